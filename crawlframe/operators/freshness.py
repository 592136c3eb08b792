"""Freshness deduplication: which requests the last fetched response still answers.

Per (instance, gid), in (ts, rid) order, the *anchor* is the latest earlier
fetch that got a response. A request is a hit when an anchor exists, its
``max_age_s`` is not 0, it is within ``max_age_s`` of the anchor (null
means no limit), and the anchor succeeded or the request accepts failures.
Otherwise it is fetched, and with a response it becomes the new anchor.

Age runs from the last *fetch*, not the last request, so this is a
recurrence: with a 10 s limit, requests at 0, 6 and 12 s are fetch, hit,
fetch. Window functions such as ``lag`` cannot express it. It runs as a
scan over narrow columns that are sorted by key and time and cut into equal
ranges, whatever the keys are. A frequent key thus spreads over as many tasks
as its rows need.

A range may begin in the middle of a key. What a piece of a key leaves behind
depends on the anchor that comes in, but only until its first fetch. So each
piece states in a short list which anchor it ends with for any incoming one;
these lists are followed from piece to piece, and then all ranges are scanned
at once, each with its true anchor. A piece whose requests accept any age has
a list of a few rows. With long limits the list may hold one row for each
answered request; it is streamed, never held.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import ensure_checkpoint_dir
from crawlframe.shipping import ship_by_value

ship_by_value(__name__)

KEY = ("instance", "gid")
SCAN_INPUT = (
    "instance", "gid", "part", "ts_us", "rid",
    "max_age_s", "serve_failures", "has_response", "status_code", "is_seed",
)
DECISION_FIELDS = [
    pa.field("decision", pa.string()),
    pa.field("anchor_rid", pa.string()),
    pa.field("anchor_ts_us", pa.int64()),
    pa.field("served_status", pa.int32()),
    pa.field("reason", pa.string()),
]
DECISION_DDL = "decision string, anchor_rid string, anchor_ts_us bigint, served_status int, reason string"

# What a piece of a key ends with, by the anchor that comes in: none, one that
# succeeded, or one that failed. A row holds for anchors older than ``below``.
NO_ANCHOR, SUCCEEDED, FAILED = range(3)
OUTCOME_DDL = (
    "instance string, gid string, part int, incoming int, below bigint, end_ts bigint, end_rid string, end_status int"
)
START_DDL = "instance string, gid string, part int, ts_us bigint, rid string, status_code int"
ALWAYS = (1 << 63) - 1
NEVER = -(1 << 63)
# Limits in seconds above this one, some 30,000 years, are all alike.
LONGEST_AGE = 10**12

# The anchor at the start of a piece: rid, time and status.
Anchor = tuple[str, int, int]


def _success(status) -> bool:
    return status is not None and (200 <= status <= 399 or status == 404)


def scan_partition(batches, passthrough: list[str], starts: dict[tuple, Anchor]):
    """Decide every row of key-sorted Arrow batches, carrying one anchor across batches.

    ``starts`` has the anchors of pieces that continue a key from an earlier range.
    """
    cur_key = None
    a_rid = a_ts = a_status = None
    for batch in batches:
        cols = {name: batch.column(name).to_pylist() for name in SCAN_INPUT}
        inst, gid, part = cols["instance"], cols["gid"], cols["part"]
        ts, rid, max_age = cols["ts_us"], cols["rid"], cols["max_age_s"]
        serve_failures, has_resp, status, is_seed = (
            cols["serve_failures"], cols["has_response"], cols["status_code"], cols["is_seed"],
        )
        n = batch.num_rows
        decision, anchor_rid, anchor_ts, served, reason = [], [], [], [], []
        keep = []
        for i in range(n):
            key = (inst[i], gid[i], part[i])
            if key != cur_key:
                cur_key = key
                a_rid, a_ts, a_status = starts.get(key, (None, None, None))
            if is_seed[i]:
                a_rid, a_ts, a_status = rid[i], ts[i], status[i]
                keep.append(False)
                continue
            keep.append(True)
            age_limit = max_age[i]
            if age_limit == 0:
                why = "forced"
            elif a_rid is None:
                why = "no_entry"
            elif age_limit is not None and ts[i] - a_ts > age_limit * 1_000_000:
                why = "stale"
            elif not (_success(a_status) or serve_failures[i]):
                why = "failure"
            else:
                why = None
            if why is None:
                decision.append("hit")
                anchor_rid.append(a_rid)
                anchor_ts.append(a_ts)
                served.append(a_status)
                reason.append(None)
            elif has_resp[i]:
                decision.append("fetched")
                anchor_rid.append(None)
                anchor_ts.append(None)
                served.append(status[i])
                reason.append(why)
                a_rid, a_ts, a_status = rid[i], ts[i], status[i]
            else:
                decision.append("no_response")
                anchor_rid.append(None)
                anchor_ts.append(None)
                served.append(None)
                reason.append(why)
        mask = pa.array(keep, pa.bool_())
        kept = batch.select(passthrough).filter(mask) if passthrough else None
        arrays = [
            pa.array(decision, pa.string()),
            pa.array(anchor_rid, pa.string()),
            pa.array(anchor_ts, pa.int64()),
            pa.array(served, pa.int32()),
            pa.array(reason, pa.string()),
        ]
        names = [f.name for f in DECISION_FIELDS]
        if kept is not None:
            arrays = list(kept.columns) + arrays
            names = list(passthrough) + names
        if pc.sum(mask).as_py() or n == 0:
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def piece_outcomes(
    times: list[int], below: list[int], refuses: list[bool], failed: list[bool]
) -> list[tuple[int, int, int]]:
    """Which row is the last anchor of a piece, for every anchor that may come in.

    The lists describe the answered requests of the piece in order: their time,
    the time before which an anchor is too old for them, whether they refuse
    failed anchors, and whether they failed themselves. Returns rows of
    (incoming kind, ``below``, last anchor), to be read from the top: the first
    row of the anchor's kind whose ``below`` is later than the anchor holds.
    Without such a row the incoming anchor stays.
    """
    ends = list(range(len(times)))
    # Later rows that can be the next fetch, the nearest last; their negated
    # bounds rise, because a row behind one with a later bound is never first.
    rows: list[int] = []
    bounds: list[int] = []
    refusing = None
    for i in reversed(range(len(times))):
        place = bisect_left(bounds, -times[i]) - 1
        following = rows[place] if place >= 0 else None
        if failed[i] and refusing is not None:
            following = refusing if following is None else min(following, refusing)
        if following is not None:
            ends[i] = ends[following]
        while bounds and bounds[-1] >= -below[i]:
            bounds.pop(), rows.pop()
        if below[i] != NEVER:
            bounds.append(-below[i]), rows.append(i)
        if refuses[i]:
            refusing = i
    nearest = [(below[i], i) for i in reversed(rows)]
    after_failure = nearest
    if refusing is not None:
        after_failure = [(bound, i) for bound, i in nearest if i < refusing] + [(ALWAYS, refusing)]
    outcomes = [(NO_ANCHOR, ALWAYS, ends[0])] if times else []
    for kind, steps in ((SUCCEEDED, nearest), (FAILED, after_failure)):
        for step, later in pairwise([*steps, None]):
            # Rows with the same end are one step.
            if later is None or ends[step[1]] != ends[later[1]]:
                outcomes.append((kind, step[0], ends[step[1]]))
    return outcomes


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The outcomes of every piece in key-sorted batches of answered requests."""
    names = [column.split()[0] for column in OUTCOME_DDL.split(", ")]
    piece, held = None, []

    def finished() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        below, refuses, status = (rows.column(name).to_pylist() for name in ("below", "refuses", "status_code"))
        found = piece_outcomes(rows.column("ts_us").to_pylist(), below, refuses, [not _success(s) for s in status])
        kinds, bounds, ends = (list(side) for side in zip(*found, strict=True))
        last = rows.select(["instance", "gid", "part", "ts_us", "rid", "status_code"]).take(pa.array(ends))
        columns = [column.combine_chunks() for column in last.columns]
        columns[3:3] = [pa.array(kinds, pa.int32()), pa.array(bounds, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        keys = list(zip(*(batch.column(name).to_pylist() for name in ("instance", "gid", "part")), strict=True))
        first = 0
        for i, key in enumerate(keys):
            if key != piece:
                if i > first:
                    held.append(batch.slice(first, i - first))
                if held:
                    yield finished()
                piece, held, first = key, [], i
        if first < len(keys):
            held.append(batch.slice(first))
    if held:
        yield finished()


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchor that comes into each piece, from outcomes sorted by key, piece, kind and bound."""
    names = [column.split()[0] for column in START_DDL.split(", ")]
    key = part = incoming = anchor = None
    for batch in batches:
        starts = []
        for inst, gid, number, kind, below, ts, rid, status in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if (inst, gid) != key:
                key, part, anchor = (inst, gid), None, None
            if number != part:
                part, incoming = number, anchor
                if incoming is not None:
                    starts.append((inst, gid, number, incoming[1], incoming[0], incoming[2]))
            if incoming is None:
                wanted = NO_ANCHOR
            else:
                wanted = SUCCEEDED if _success(incoming[2]) else FAILED
            # Only the first row that holds counts; it replaces the incoming anchor.
            if kind == wanted and anchor is incoming and (incoming is None or below > incoming[1]):
                anchor = (rid, ts, status)
        columns = list(zip(*starts, strict=True)) or [[]] * len(names)
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _starts(ordered: DataFrame) -> dict[tuple, Anchor]:
    """Anchors of the pieces that continue a key; there is at most one for each range."""
    key = F.struct(*KEY)
    ranges = ordered.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last")).orderBy("part").collect()
    cut = {tuple(after["first"]) for before, after in pairwise(ranges) if before["last"] == after["first"]}
    if not cut:
        return {}
    keys = ordered.sparkSession.createDataFrame(list(cut), "cut_instance string, cut_gid string")
    same = F.col("instance").eqNullSafe(F.col("cut_instance")) & F.col("gid").eqNullSafe(F.col("cut_gid"))
    limit = F.col("max_age_s")
    below = (
        F.when(F.col("is_seed") | (limit == 0), F.lit(ALWAYS))
        .when(limit.isNull(), F.lit(NEVER))
        .otherwise(F.col("ts_us") - F.least(limit, F.lit(LONGEST_AGE)) * 1_000_000)
    )
    answered = (
        ordered.where("has_response")
        .join(F.broadcast(keys), same, "left_semi")
        .select(*KEY, "part", "ts_us", "rid", "status_code", below.alias("below"), (~F.col("serve_failures")).alias("refuses"))
    )
    outcomes = answered.mapInArrow(_outcomes, OUTCOME_DDL)
    order = (*KEY, "part", "incoming", "below")
    starts = outcomes.repartition(*KEY).sortWithinPartitions(*order).mapInArrow(_follow, START_DDL).collect()
    return {(r["instance"], r["gid"], r["part"]): (r["rid"], r["ts_us"], r["status_code"]) for r in starts}


def dedupe_fresh(
    rows: DataFrame,
    seeds: DataFrame | None = None,
    passthrough: list[str] | tuple[str, ...] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Decide hit, fetched or no_response for each request row.

    ``rows`` needs ``instance, gid, ts, rid, max_age_s, serve_failures,
    has_response, status_code`` (the response status, null without one).
    ``seeds`` optionally gives an existing stored entry per key as
    ``instance, gid, stored_at, stored_rid, status_code``; it acts as the
    anchor before the key's first row. Rows must be unique by ``rid``.
    ``ranges`` fixes how many ranges the rows are cut into; by default Spark
    chooses.

    Returns ``passthrough`` columns plus ``decision`` ('hit', 'fetched',
    'no_response'), ``anchor_rid``, ``anchor_ts`` (the serving fetch of a
    hit), ``served_status`` and ``reason`` (why a non-hit missed: 'forced',
    'no_entry', 'stale' or 'failure').
    """
    passthrough = list(passthrough)
    base = rows.select(
        *KEY,
        F.unix_micros("ts").alias("ts_us"),
        "rid",
        F.col("max_age_s").cast("long").alias("max_age_s"),
        F.coalesce("serve_failures", F.lit(False)).alias("serve_failures"),
        F.coalesce("has_response", F.lit(False)).alias("has_response"),
        F.col("status_code").cast("int").alias("status_code"),
        F.lit(False).alias("is_seed"),
        *[F.col(c) for c in passthrough if c not in SCAN_INPUT],
    )
    if seeds is not None:
        seed_rows = seeds.select(
            *KEY,
            F.unix_micros("stored_at").alias("ts_us"),
            F.col("stored_rid").alias("rid"),
            F.lit(None).cast("long").alias("max_age_s"),
            F.lit(False).alias("serve_failures"),
            F.lit(True).alias("has_response"),
            F.col("status_code").cast("int").alias("status_code"),
            F.lit(True).alias("is_seed"),
        )
        base = base.unionByName(seed_rows, allowMissingColumns=True)
    order = (*KEY, "ts_us", F.desc("is_seed"), "rid")
    cut = base.repartitionByRange(*([ranges] if ranges else []), *order)
    ordered = cut.sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    columns = list(dict.fromkeys(list(SCAN_INPUT) + passthrough))
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = ordered.select(*columns).checkpoint()
    starts = _starts(ordered)
    out_fields = [ordered.schema[c] for c in passthrough]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    schema = f"{ddl}, {DECISION_DDL}" if ddl else DECISION_DDL

    def run(batches):
        return scan_partition(batches, passthrough, starts)

    decided = ordered.mapInArrow(run, schema)
    return decided.withColumn("anchor_ts", F.timestamp_micros("anchor_ts_us")).drop("anchor_ts_us")
