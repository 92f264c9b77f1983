"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import collections
import datetime
import decimal

from pyspark.sql import DataFrame, Row


def norm(v):
    """A hashable, engine-neutral form of one value or row."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def rows(df: DataFrame) -> collections.Counter:
    """The rows of a DataFrame as a multiset."""
    return collections.Counter(norm(r) for r in df.collect())


def same_rows(df: DataFrame, expected) -> bool:
    return rows(df) == collections.Counter(norm(r) for r in expected)


def diff(df: DataFrame, expected) -> str:
    got, want = rows(df), collections.Counter(norm(r) for r in expected)
    return f"only in Spark: {list((got - want).items())[:5]}; only expected: {list((want - got).items())[:5]}"
