"""Joins against small lookup tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, measured as JSON text, that is shipped whole to every task.
BROADCAST_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take at most ``limit`` bytes.

    Measuring is one cheap job over the lookup table.  A larger table is left
    to the optimizer, which then picks a shuffled join.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
