"""Count the tokens of whole texts for a byte-level BPE vocabulary.

Most words of a text are a token of their own. Which vocabulary strings encode
alone as one token is proven once, by encoding each of them. A text is then
split as the tokenizer splits it before merging; pieces among the proven
strings count as one, and only the others go through the merges, once for each
distinct piece that a task meets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE splits a text before it merges. \p{White_Space} is
# what the tokenizer library means by \s.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Pieces remembered at a time in a task, and the length of text from which
# pieces are taken one by one instead of all at once.
REMEMBERED = 500_000
LONG_TEXT = 1_000_000


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that are one piece and encode alone as one token."""
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    strings = []
    for written in tokenizer.get_vocab(with_added_tokens=False):
        try:
            strings.append(bytes(byte_of[letter] for letter in written).decode())
        except (KeyError, UnicodeDecodeError):
            continue
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, found, strict=True) if len(e.ids) == 1 and PIECES.fullmatch(s))


class PieceLengths(dict):
    """Tokens in a piece: one for the proven strings, merged on first sight for others."""

    def __init__(self, whole: frozenset[str], tokenizer: Tokenizer):
        super().__init__(dict.fromkeys(whole, 1))
        self.most = len(whole) + REMEMBERED
        self.merge = tokenizer.model.tokenize
        self.letters = byte_letters()

    def __missing__(self, piece: str) -> int:
        written = "".join([self.letters[byte] for byte in piece.encode()])
        length = len(self.merge(written))
        if len(self) < self.most:
            self[piece] = length
        return length


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to ``docs``, in place of the text.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library,
    read on the driver. No begin, end or other special tokens are added; where
    a text holds a special token's string, that counts as the one token. Null
    texts count as empty. All other columns are returned as they are.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    _check(json.loads(definition))
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(Tokenizer.from_str(definition)))
    )
    others = [field for field in docs.schema if field.name != text_col]
    names = [f"c{i}" for i in range(len(others))]
    plain = docs.select(
        F.coalesce(text_col, F.lit("")).alias("text"), *[F.col(f"`{f.name}`").alias(n) for f, n in zip(others, names)]
    )
    schema = ", ".join([f"{n} {f.dataType.simpleString()}" for f, n in zip(others, names)] + ["n_tokens long, n_bytes long"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, whole = shared.value
        tokenizer = Tokenizer.from_str(definition)
        lengths = PieceLengths(whole, tokenizer)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        for batch in batches:
            texts = batch.column(0).to_pylist()
            counts = [_count(text, lengths, special) for text in texts]
            sizes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())],
                [*names, "n_tokens", "n_bytes"],
            )

    rows = plain.mapInArrow(counted, schema)
    return rows.select(*[F.col(n).alias(f.name) for f, n in zip(others, names)], "n_bytes", "n_tokens")


def _check(definition: dict) -> None:
    """Refuse tokenizers whose rules differ from plain byte-level BPE."""
    splitter = definition.get("pre_tokenizer") or {}
    plain = (
        definition["model"]["type"] == "BPE"
        and not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in definition.get("added_tokens", []))
    )
    if not plain:
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _count(text: str, lengths: PieceLengths, special: list[str]) -> int:
    for token in special:
        if token in text:
            parts = text.split(token)
            return len(parts) - 1 + sum(_count(part, lengths, special) for part in parts)
    if len(text) > LONG_TEXT:
        return sum(lengths[match[0]] for match in PIECES.finditer(text))
    return sum(map(lengths.__getitem__, PIECES.findall(text)))
