"""A uniform shuffle into shards of exact size.

The rows are dealt into cells by a hash. A communication matrix says how many
rows go from each cell to each shard; drawing it from the multivariate
hypergeometric distribution gives exactly the counts that a uniform random
permutation of all rows would give. Rows are permuted inside their cell, sent
to their shards by that matrix, and permuted again inside their shard, so
every order of the corpus is equally likely and every shard gets its exact
share. Only counts reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task permutes at a time.
CELL_ROWS = 200_000


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` from ``good + bad``, by inverting the
    distribution over twelve standard deviations around its mode. Unlike
    numpy's own sampler it has no limit on the number of items."""
    total = good + bad
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    spread = math.sqrt(draws * (good / total) * (bad / total) * (total - draws) / max(1, total - 1))
    reach = int(12 * spread) + 20
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratio = (good - k[:-1]) * (draws - k[:-1]) / ((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], side="right").clip(max=len(k) - 1)])


def communication_matrix(cells: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows sent from each cell to each shard: row sums are ``cells``, column
    sums are ``shards``, drawn as a uniform permutation would have them."""
    rng = np.random.default_rng(seed)
    room = list(shards)
    matrix = np.zeros((len(cells), len(shards)), np.int64)
    for c, size in enumerate(cells):
        left, after = size, sum(room)
        for s, free in enumerate(room):
            after -= free
            matrix[c, s] = taken = _hypergeometric(rng, free, after, left)
            left -= taken
        room = [free - int(taken) for free, taken in zip(room, matrix[c], strict=True)]
    return matrix


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its position
    there from 0 without gaps. Shard sizes differ by one at most.

    ``key`` and the seed decide the order. Rows with a NULL or repeated key are
    kept; their other columns break the tie. All columns are carried, except
    that ``shard`` and ``slot`` replace columns of those names. An empty table
    gives no rows.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    n_cells = max(1, -(-total // CELL_ROWS), spark.sparkContext.defaultParallelism)

    def place(salt: int):
        return F.xxhash64(F.lit(f"{seed}/{salt}"), *(F.col(f"row.`{c}`") for c in [key, *columns]))

    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    dealt = packed.select("row", F.pmod(place(0), F.lit(n_cells)).cast("int").alias("cell"))
    counts = {r["cell"]: r["count"] for r in dealt.groupBy("cell").count().collect()}
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([counts.get(c, 0) for c in range(n_cells)], sizes, seed)
    ends = spark.createDataFrame(
        [(c, row) for c, row in enumerate(np.cumsum(matrix, axis=1).tolist())], "cell int, ends array<bigint>"
    )

    within_cell = Window.partitionBy("cell").orderBy(place(1), "row")
    ranked = dealt.withColumn("rank", F.row_number().over(within_cell))
    shard = F.size(F.filter("ends", lambda end: end < F.col("rank")))
    sent = ranked.join(F.broadcast(ends), "cell").select(
        "row", shard.alias("shard"), F.pmod(place(2), F.lit(n_cells)).cast("int").alias("bin")
    )

    bins = sent.groupBy("shard", "bin").count()
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within_bin = Window.partitionBy("shard", "bin").orderBy(place(3), "row")
    placed = sent.withColumn("slot", F.row_number().over(within_bin) - 1).join(starts, ["shard", "bin"])
    return placed.select("row.*", "shard", (F.col("first") + F.col("slot")).alias("slot"))
