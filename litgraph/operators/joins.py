"""Joins that stay balanced when a few keys hold most rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(rows: DataFrame, facts: DataFrame, keys: list[str], n: str) -> DataFrame:
    """Left join of ``rows`` with ``facts``, which has one row for each key; null keys match.

    ``n`` names the column of ``facts`` with the key's number of rows.  Keys that
    hold over a thousandth of all rows, so fewer than a thousand keys, are
    broadcast.  The others are joined by a shuffle, in which no key weighs much.
    ``rows`` and ``facts`` are read twice, so pass stored tables.
    """
    total = facts.agg(F.sum(n)).first()[0] or 0
    side = facts.select(*(F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in facts.columns
                          if c != n), (F.col(n) * 1000 > total).alias("_heavy"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys))
    heavy, light = F.broadcast(side.where("_heavy")), side.where("not _heavy")
    return (rows.join(heavy, same).unionByName(rows.join(heavy, same, "left_anti")
                                               .join(light, same, "left"))
            .drop("_heavy", *(f"_{c}" for c in keys)))
