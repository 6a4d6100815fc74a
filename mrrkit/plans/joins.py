"""Join helpers that broadcast only relations with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    Reads no more than ``max_rows + 1`` rows, so the check costs little even
    when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Above the bound the join falls back to Spark's own choice (a shuffle join,
    or an adaptive broadcast if runtime sizes allow it).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
