"""Web archives and the ordered history of their captures.

Pages are written as WARC records, equal payloads once. Reading an archive back
gives a run of captures, sorted where it is read. The runs are cut at common
keys, and for each range a loser tree merges its pieces of all runs, so the
whole index is ordered by URL key and time without sorting it again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.lineage import settle

# Payload bytes in an archive file, about; captures in a merged range, about;
# and keys gathered to cut the ranges, about, however many archives there are.
ARCHIVE_BYTES = 32_000_000
RANGE_CAPTURES = 50_000
CUT_KEYS = 20_000

_CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, "
    "payload_digest string, record_type string, refers_to long"
)


def write_archives(pages: DataFrame, folder: str, captured_at: F.Column, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into new files in ``folder``.

    The payload is the HTML in UTF-8; null counts as empty. Of equal payloads
    of at least ``least_bytes``, the page with the smallest id is stored as a
    response, and the others are revisits of it without the payload. Rows that
    repeat the smallest id are all responses. Null ids and URLs stay null, and
    a page without an id revisits any page with one.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    size = F.octet_length("payload")
    seen = settle(
        records.where(size >= least_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"), F.sum(size).alias("bytes"))
    )
    repeated = seen.where("pages > 1").select("sha1", "first_page")
    average = seen.agg(F.sum("bytes") / F.sum("pages")).first()[0] or 1
    lines = records.join(repeated, "sha1", "left").mapInArrow(_records, "record binary")
    (
        # A record ends with a line break, which the text writer adds.
        lines.select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", "\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / max(average, 1))))
        .text(folder)
    )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = pa.array([_record(row) for row in batch.to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([records], ["record"])


def _record(row: dict[str, Any]) -> bytes:
    """A WARC record without its very last line break."""
    page, first, payload = row["page_id"], row["first_page"], row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    revisit = first is not None and page != first
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", row["captured_at"]),
        ("WARC-Target-URI", None if row["url"] is None else " ".join(row["url"].split())),
        ("WARC-Page-ID", page),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To-Page-ID", first if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if revisit:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r"


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in an archive."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {version[:40]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def url_key(url: str | None) -> str:
    """The host from its top domain down, then path and query, in lower case: ``org,example)/a?b=1``."""
    if url is None:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, ordered by URL key, time and page.

    ``range_no`` and ``place`` give a capture's position in that order.
    ``payload_bytes`` and ``payload_digest`` describe the full payload, for
    revisits too. A response whose payload does not match its digest raises an
    error.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = settle(archives.mapInArrow(_sorted_run, f"run string, place int, {_CAPTURE}"))
    total = runs.count()
    step = max(1, -(-total // CUT_KEYS))
    order = ("url_key", "captured_at", "page_id")
    sampled = runs.where(F.pmod(F.xxhash64("run", "place"), F.lit(step)) == 0).select(*order).toArrow().to_pylist()
    keys = sorted(_sort_key(row) for row in sampled)
    ranges = max(1, -(-total // RANGE_CAPTURES))
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
    placed = runs.mapInArrow(
        lambda batches: _cut_runs(batches, cuts), f"run string, place int, {_CAPTURE}, range_no int"
    )
    return placed.groupBy("range_no").applyInArrow(_merge_runs, f"range_no int, place int, {_CAPTURE}")


def _sort_key(row: dict[str, Any]) -> tuple[str, str, int]:
    page = row["page_id"]
    return row["url_key"], row["captured_at"] or "", -(1 << 63) if page is None else page


def _sorted_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            with gzip.open(io.BytesIO(content.as_py())) as file:
                captures = sorted((_capture(*record) for record in read_records(file)), key=_sort_key)
            rows = [{"run": path.as_py(), "place": i, **capture} for i, capture in enumerate(captures)]
            schema = schema or _arrow_schema(("run", pa.string()), ("place", pa.int32()))
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _arrow_schema(*more: tuple[str, pa.DataType]) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([*more, *((name, kinds[kind]) for name, kind in map(str.split, _CAPTURE.split(", ")))])


def _capture(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(head.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
    if fields["warc-type"] == "response":
        if (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
            raise ValueError(f"the payload of page {fields.get('warc-page-id')} does not match its digest")
    page, first = fields.get("warc-page-id"), fields.get("warc-refers-to-page-id")
    url = fields.get("warc-target-uri")
    return {
        "url_key": url_key(url),
        "captured_at": fields.get("warc-date"),
        "page_id": None if page is None else int(page),
        "url": url,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": None if first is None else int(first),
    }


def _cut_runs(batches: Iterator[pa.RecordBatch], cuts: list[tuple[str, str, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select(["url_key", "captured_at", "page_id"]).to_pylist()
        ranges = pa.array([bisect_right(cuts, _sort_key(row)) for row in keys], pa.int32())
        yield batch.append_column("range_no", ranges)


def _merge_runs(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Merge the pieces of all runs in one range; within a run, ``place`` tells the order."""
    pieces: dict[str, list[dict[str, Any]]] = {}
    for row in sorted(rows.to_pylist(), key=lambda row: row["place"]):
        pieces.setdefault(row["run"], []).append(row)
    merged = [
        {**row, "range_no": key[0].as_py(), "place": place}
        for place, row in enumerate(merge_sorted([pieces[run] for run in sorted(pieces)]))
    ]
    return pa.Table.from_pylist(merged, schema=_arrow_schema(("range_no", pa.int32()), ("place", pa.int32())))


def merge_sorted(runs: Sequence[Sequence[dict[str, Any]]]) -> Iterator[dict[str, Any]]:
    """K-way merge of sorted runs with a loser tree.

    Each inner node keeps the run that lost there. After the winner's next
    element comes up, only the nodes on its way to the root are compared again.
    Of equal elements the earlier run's comes first.
    """
    count = len(runs)
    if not count:
        return
    readers = [iter(run) for run in runs]
    heads = [next(reader, None) for reader in readers]
    # Ended runs sort behind all others.
    keys = [(head is None, *(_sort_key(head) if head else ("", "", 0)), i) for i, head in enumerate(heads)]
    losers = [0] * count

    def settle_node(node: int) -> int:
        """Play all matches below a node; its loser stays, the winner goes up."""
        if node >= count:
            return node - count
        left, right = settle_node(2 * node), settle_node(2 * node + 1)
        winner, losers[node] = (left, right) if keys[left] < keys[right] else (right, left)
        return winner

    winner = settle_node(1) if count > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        head = heads[winner] = next(readers[winner], None)
        keys[winner] = (head is None, *(_sort_key(head) if head else ("", "", 0)), winner)
        node = (winner + count) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
