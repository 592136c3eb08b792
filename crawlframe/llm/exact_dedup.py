"""Exact duplicates, combined in stages that no single popular text can overload.

Texts are equal when they agree after white space is removed. Each input
partition first reduces its copies to one winner. Winners of a text are merged
under their digest; those of a hot text, one that many rows share, are spread
over salts, and the winners of the salts are combined last. Each of these
groupings compares the contents themselves; the digest only says where they meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.lineage import settle

# A text is hot when more than one row in so many holds it. There can be no
# more hot texts than this, so their digests always fit into a broadcast.
HOT_SHARE = 1_000
SALTS = 32

WHITE_SPACE = " \t\n\v\f\r"
RESULT = ["digest", "best", "size"]


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group rows whose texts are equal but for white space, and choose the one that stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the row that
    stays), ``group_size`` (rows with this text), ``kept`` and ``digest`` of the
    text without white space. The longest original text stays; of equally long
    ones that with the smallest id.

    A null text counts as empty, and all empty and blank texts are equal. Rows
    without an id take part, but stay only where no equally long row has an id.
    Of rows that agree in id, length and text exactly one is kept. Texts of any
    length are compared whole, even if ``digest`` gives different texts the same
    value. Other columns of ``docs`` play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.length(text).cast("long").alias("points"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    members = settle(rows.groupBy("digest", "doc_id", "points").agg(F.count("*").alias("copies")))
    many = members.agg(F.sum("copies")).first()[0] or 0
    counted = members.groupBy("digest").agg(F.sum("copies").alias("rows"))
    hot = settle(counted.where(F.col("rows") * HOT_SHARE > many).select("digest", F.lit(True).alias("hot")))

    salt = F.when(F.col("hot"), F.spark_partition_id() % SALTS + 1).otherwise(0)
    merged = _winners(_alone(rows).join(F.broadcast(hot), "digest", "left").withColumn("salt", salt), "digest", "salt", "content")
    # A text that is not hot is complete now; only its winner is needed further on.
    merged = settle(merged.withColumn("content", F.when(F.col("salt") > 0, F.col("content"))))
    combined = _winners(merged.where("salt > 0"), "digest", "content")
    winners = settle(merged.where("salt = 0").select(*RESULT).union(combined.select(*RESULT)))

    popular = winners.join(F.broadcast(hot), "digest", "left_semi")
    labelled = members.join(F.broadcast(hot), "digest", "left_semi").join(F.broadcast(popular), "digest")
    labelled = labelled.unionByName(members.join(F.broadcast(hot), "digest", "left_anti").join(winners, "digest"))
    shared = settle(winners.groupBy("digest").count().where("count > 1").select("digest"))
    if not shared.isEmpty():
        # Different texts with one digest: their rows find their winner by content.
        mixed = rows.join(shared, "digest", "left_semi")
        copies = mixed.groupBy("digest", "content", "doc_id", "points").agg(F.count("*").alias("copies"))
        found = copies.join(_winners(_alone(mixed), "digest", "content"), ["digest", "content"]).drop("content")
        labelled = labelled.join(shared, "digest", "left_anti").unionByName(found)
    wins = (F.col("best.points") == -F.col("points")) & F.col("best.doc_id").eqNullSafe(F.col("doc_id"))
    return labelled.select("*", F.posexplode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (wins & (F.col("pos") == 0)).alias("kept"),
        "digest",
    )


def _alone(rows: DataFrame) -> DataFrame:
    """Every row as the winner of a group of one."""
    best = F.struct((-F.col("points")).alias("points"), F.isnull("doc_id").alias("anonymous"), "doc_id")
    return rows.select("digest", "content", best.alias("best"), F.lit(1).alias("size"))


def _winners(rows: DataFrame, *keys: str) -> DataFrame:
    """The best row and the size of each group; every task combines its own rows before they are shuffled."""
    return rows.groupBy(*keys).agg(F.min("best").alias("best"), F.sum("size").alias("size"))
