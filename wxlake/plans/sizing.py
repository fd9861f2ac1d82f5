"""Join-side sizing: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured with a job over ``df`` (meant for dimension
    tables and lookups).  Above the bound the frame is returned unmarked and the
    join falls back to a shuffle join, which adaptive execution may still turn
    into a broadcast from measured shuffle sizes.  Pass ``rows`` when the
    count is already known (for example for a persisted dimension).
    """
    if rows is None:
        rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def partitions_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Shuffle partitions that give a task about ``rows_per_task`` of ``rows``, and no
    fewer than the session's own number.

    For steps whose memory grows with the rows of a task: partitions left to
    adaptive execution are merged by their compressed size, which says little of it.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


class MeasuredFrame:
    """A small DataFrame persisted once with its measured row count.

    Used for dimensions that several steps of one job join against: the
    count that proves the broadcast bound also fills the cache, so the
    dimension is computed once.  Persisted blocks lost with an executor are
    recomputed from lineage.
    """

    def __init__(self, df: DataFrame):
        from pyspark import StorageLevel

        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.rows = self.df.count()

    def for_join(self, max_rows: int) -> DataFrame:
        return broadcast_if_small(self.df, max_rows, self.rows)
