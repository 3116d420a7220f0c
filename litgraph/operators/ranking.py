"""Top-k per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column],
                    k: int, rank_col: str = "rank", salt_cols: list[str] | None = None,
                    buckets: int = 64) -> DataFrame:
    """Keep the ``k`` first rows of each group under ``order``, numbered 1..k.

    The ranking runs in two phases.  Rows are first ranked inside
    (group, salt) sub-groups, the salt being a hash of ``salt_cols`` into
    ``buckets`` values, and only each sub-group's first ``k`` survive; the
    final ranking then sees at most ``buckets * k`` rows per group.  A group
    holding a third of all rows is thus spread over ``buckets`` tasks, and
    the result is exact because a row outside its sub-group's first ``k``
    cannot be in the group's first ``k``.  ``order`` must be a total order.
    """
    if salt_cols:
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
        w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        df = (salted.withColumn("_r1", F.row_number().over(w1))
              .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def by_key_for_fanout(df: DataFrame, keys: list[str], rows: int = 0,
                      rows_per_task: int = 1) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into more than the session's shuffle partitions.

    With ``rows`` there are so many partitions that each has about ``rows_per_task``
    of them, so that what a task holds does not grow with the table.

    Use before a self-join whose output is much larger than its input (all
    pairs within a key).  Adaptive execution sizes partitions by input bytes
    and could put a small input, and so the whole fan-out, in one task; an
    explicit partition count is kept as is.  Both sides of the self-join then
    share this partitioning, so it is the join's only shuffle.  The count differs
    from the session's, as Spark would otherwise drop this step after an aggregation by
    the same keys and merge that one's partitions by bytes.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n + 1, -(-rows // rows_per_task)), *keys)
