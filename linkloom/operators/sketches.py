"""Bounded-memory summaries of the repost stream.

* Distinct accounts: Spark's HyperLogLog++ (``approx_count_distinct``).
* Heavy hitters by weight: a weighted Misra-Gries summary (Misra and Gries,
  1982; mergeable as shown by Agarwal et al., "Mergeable Summaries", PODS
  2012). Each task keeps at most ``capacity`` counters for its partition and
  emits them; the summaries are merged by a keyed sum followed by one global
  decrement. Every estimate is an underestimate by at most
  ``W / (capacity + 1)``, where ``W`` is the total weight.
* Quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 4000


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """One row ``n_keys``: HyperLogLog++ estimate of distinct values."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("n_keys"))


def _partition_summary(capacity: int):
    """The per-partition summary function. It is self-contained (pandas
    only), so Python workers need nothing but pandas to run it."""

    def shrink(counters: dict) -> dict:
        # Misra-Gries decrement: subtract the (capacity+1)-th largest count.
        if len(counters) <= capacity:
            return counters
        cut = sorted(counters.values(), reverse=True)[capacity]
        return {k: v - cut for k, v in counters.items() if v > cut}

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for batch in batches:
            sums = batch.groupby("item", sort=False)["w"].sum()
            total += int(sums.sum())
            for item, w in sums.items():
                counters[item] = counters.get(item, 0) + int(w)
            if len(counters) > 2 * capacity:
                counters = shrink(counters)
        counters = shrink(counters)
        items = list(counters.keys()) + [None]
        weights = list(counters.values()) + [total]
        yield pd.DataFrame({"item": pd.Series(items, dtype=object), "w": pd.Series(weights, dtype="int64")})

    return summarize


def heavy_hitters(
    df: DataFrame, item: str, weight: str, report_share: float, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Items whose estimated share of the total weight is at least
    ``report_share``: rows ``(item, est_weight, total)``.

    An item with true weight above ``report_share * W + W / (capacity + 1)``
    is always reported, and every reported item has a true weight of at
    least its estimate. Items must not be NULL, weights non-negative; a NULL
    weight counts as 0.

    Each task summarizes its partition into at most ``capacity`` counters
    plus its total weight (the row with a NULL item). The merged summary
    holds at most ``capacity + 1`` rows per task and is checkpointed once.
    """
    rows = df.select(F.col(item).cast("string").alias("item"), F.coalesce(F.col(weight), F.lit(0)).alias("w"))
    summaries = rows.mapInPandas(_partition_summary(capacity), "item string, w bigint")
    merged = summaries.groupBy("item").agg(F.sum("w").alias("w")).checkpoint()
    total = merged.where(F.col("item").isNull()).agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    counters = merged.where(F.col("item").isNotNull())
    # The (capacity+1)-th largest merged counter is the global decrement; the
    # top-k keeps only capacity+1 rows per task.
    top = counters.orderBy(F.col("w").desc()).limit(capacity + 1).agg(F.count(F.lit(1)), F.min("w")).first()
    cut = top[1] if top[0] > capacity else 0
    est = (F.col("w") - F.lit(cut)).cast("double")
    return counters.select("item", est.alias("est_weight"), F.lit(total).cast("bigint").alias("total")).where(
        (F.col("est_weight") > 0) & (F.col("est_weight") >= F.lit(report_share * total))
    )


def approx_quantiles(df: DataFrame, column: str, quantiles, accuracy: int = 10000) -> DataFrame:
    """Rows ``(quantile, value)``: each value's rank lies within about
    ``n / accuracy`` of ``quantile * n``."""
    qs = list(quantiles)
    summary = df.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value")))
    )
