"""Approximate statistics for very large corpora, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root


def approx_distinct_per_group(df: DataFrame, group: str, cols: list[str],
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group (relative std. error ``rsd``).

    Sketches are merged by register-wise maximum, so the estimate does not
    depend on input order or partitioning.
    """
    return df.groupBy(group).agg(
        F.approx_count_distinct(F.struct(*cols), rsd).cast("bigint").alias("authors"))


def approx_quantiles(values: DataFrame, col: str, qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles: rank error at most N / ``accuracy``."""
    row = values.agg(F.percentile_approx(col, qs, accuracy).alias("_q"))
    return row.select(F.posexplode("_q").alias("_i", "degree")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
        F.col("degree").cast("bigint").alias("degree"))


def heavy_hitters(items: DataFrame, key_cols: list[str], weight: str,
                  support: float = 0.01, k: int = 400) -> DataFrame:
    """Keys whose total weight is at least ``support`` of the whole.

    Each partition keeps a Misra-Gries summary of ``k`` counters and updates
    it batch by batch (add the batch, subtract the (k+1)-th largest weight,
    keep the positive ones); summaries are summed across partitions.  Every
    estimate is an under-estimate by at most T / (k + 1).  Keys whose
    estimate reaches ``support - 1/(k+1)`` of T are reported, which keeps
    every true heavy hitter and drops any key below ``support / 2`` when
    1/(k+1) <= support / 2.  Only k rows per partition are shuffled, with
    the partition's total in a row of its own, so the items are read once.
    """
    import pandas as pd

    names = ", ".join(f"{c} string" for c in key_cols)

    def summarize(batches):
        kept, total = None, 0
        for batch in batches:
            total += int(batch[weight].sum())
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            kept = rows.groupby(key_cols, sort=False, dropna=False, as_index=False)[weight].sum()
            if len(kept) > k:
                kept[weight] -= kept[weight].nlargest(k + 1).iloc[-1]
                kept = kept[kept[weight] > 0]
        if total:
            yield kept.rename(columns={weight: "est"}).assign(total=0).astype({"est": "int64"})
            yield pd.DataFrame([[None] * len(key_cols) + [0, total]],
                               columns=[*key_cols, "est", "total"])

    work_root(items.sparkSession)
    est = (items.select(*key_cols, weight)
           .mapInPandas(summarize, f"{names}, est long, total long").groupBy(*key_cols)
           .agg(F.sum("est").alias("est_count"), F.sum("total").alias("total")).checkpoint())
    total = est.agg(F.sum("total")).first()[0] or 0
    threshold = (support - 1.0 / (k + 1)) * total
    return est.where(F.col("est_count") >= F.lit(threshold)).drop("total")
