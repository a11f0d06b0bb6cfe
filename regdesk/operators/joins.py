"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else
    unchanged (the join then shuffles both sides). Counting a lookup table is a
    cheap job; the bound it proves is what makes the broadcast safe."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
