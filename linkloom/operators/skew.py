"""Joins of many rows per key with one looked-up row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_side(df: DataFrame) -> DataFrame:
    """Spread the one-row-per-key side of a join evenly before the join.

    An aggregate on the join key is already partitioned by that key, so Spark
    would join it in place, and adaptive execution cannot split such a join: all
    rows of a hot account would go to one task. Spread first, both sides are
    shuffled for the join itself, and the hot account is split. Only the small
    side moves once more.
    """
    return df.hint("rebalance")
