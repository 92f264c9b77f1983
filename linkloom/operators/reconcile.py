"""Reconciling the names of two account lists.

Names are compared exactly: case, inner spaces and Unicode forms all
matter. The result codes each name:

* ``0``: in the first list only, however often;
* ``-1``: in the second list only;
* ``n > 1``: in both, and ``n`` times in the first.

A name in both lists that occurs exactly once in the first is left out.
Repeats in the second list never change a code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import clean_name


def diff_names(a: DataFrame, b: DataFrame, on: str = "name") -> DataFrame:
    """Codes ``(name, code)`` for the names of lists ``a`` and ``b``.

    One aggregation per side, then a full outer join on the name; both sides
    shuffle on the name only once.
    """
    counts = a.select(clean_name(on).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n_a"))
    present = b.select(clean_name(on).alias("name")).distinct().withColumn("in_b", F.lit(True))
    joined = counts.join(present, "name", "full_outer")
    code = (
        F.when(F.col("in_b").isNull(), F.lit(0))
        .when(F.col("n_a").isNull(), F.lit(-1))
        .otherwise(F.col("n_a"))
        .cast("bigint")
    )
    return joined.select("name", code.alias("code")).where(F.col("code") != 1)
