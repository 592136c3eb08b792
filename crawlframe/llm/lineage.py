"""Cut a frame's lineage with a reliable checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import ensure_checkpoint_dir
from crawlframe.sizing import BROADCAST_ROWS


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    The rows are then computed once, and a lost executor costs no more than
    the stage that runs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_few(settled: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for settled rows of a few numbers when there are at most ``rows`` of them.

    What they are joined with is then not shuffled to meet them; more rows are
    joined by shuffle.
    """
    return F.broadcast(settled) if settled.count() <= rows else settled


def settle_ids(df: DataFrame) -> DataFrame:
    """Settle rows of a few numbers that are to be joined with larger ones."""
    return sent_if_few(settle(df))
