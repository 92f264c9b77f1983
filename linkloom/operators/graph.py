"""Graph operators on keyed repost edges.

A graph is an edge DataFrame with ``src`` and ``dst`` key columns of any
orderable type (name keys as strings, or 32-bit hashes as bigints). Edge
direction is ignored for components.

Two component algorithms are provided, both iterating over rows rather than
lists so that no component is ever gathered into one task while iterating:

* ``connected_components``: the large-star / small-star method (Kiveris et
  al., "Connected Components in MapReduce and Beyond", SoCC 2014). Its edge
  set never grows, and it converges in a number of rounds logarithmic in the
  graph size, so long chains and huge stars are both cheap.
* ``hash_to_min_clusters``: Hash-to-Min (Rastogi et al., ICDE 2013), which
  also yields per-vertex cluster lists. Kept as the clusters job and as an
  independent cross-check of the first.

Each round is written as a Parquet table under ``state_dir``. That cuts the
lineage, survives the loss of executors, and lets a stopped run resume from
the last completed round; a state folder of another input is refused. Each round's row count is observed while it is
written; when it differs from the previous round's the state has changed.
When it is equal, an exact test decides, never the counts alone: for
components, whether the round is already a forest of stars around each
component's smallest vertex (the fixed point, found without waiting for a
repeated round); for Hash-to-Min, whether the two rounds are equal as sets.
A run that has not converged after ``max_iter`` rounds fails.

Long chains keep a few vertices moving for many rounds after all others have
found their root. Once a round hardly removes links, the settled leaves are
therefore set aside, and later rounds work on what still moves.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from linkloom.operators.skew import lookup_side
from linkloom.sources import storage

LOG = logging.getLogger(__name__)

DEFAULT_MAX_ITER = 100


class NotConvergedError(RuntimeError):
    """An iterative graph job did not reach a fixed point in time."""


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Edges whose two ends have different keys."""
    return edges.where(F.col("src") != F.col("dst"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every key at either end of an edge, self-links included."""
    return edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct()


def weighted_degree(edges: DataFrame) -> DataFrame:
    """Summed weight of the edges touching each key, ignoring direction.

    A self-link counts twice; NULL weights add nothing. The two ends are
    unpivoted and summed in one keyed aggregation, which combines map-side,
    so a hub account costs one partial row per task before the shuffle.
    """
    ends = edges.select(
        F.explode(F.array("src", "dst")).alias("v"), F.coalesce("weight", F.lit(0)).alias("w")
    )
    return ends.groupBy("v").agg(F.sum("w").cast("bigint").alias("weight"))


def neighborhoods(edges: DataFrame) -> DataFrame:
    """Rows ``(v, member)``: each key with itself and every key linked to it
    in either direction, self-links dropped first, repeats removed."""
    links = drop_self_loops(edges).select("src", "dst")
    return (
        links.select(
            F.inline(
                F.array(
                    F.struct(F.col("src").alias("v"), F.col("dst").alias("member")),
                    F.struct(F.col("dst").alias("v"), F.col("src").alias("member")),
                    F.struct(F.col("src").alias("v"), F.col("src").alias("member")),
                    F.struct(F.col("dst").alias("v"), F.col("dst").alias("member")),
                )
            )
        )
        .distinct()
    )


# --------------------------------------------------------------------------
# Round bookkeeping shared by the iterative jobs
# --------------------------------------------------------------------------


def _round_path(state_dir: str, r: int) -> str:
    return f"{state_dir}/round-{r:05d}"


def _last_complete_round(spark, state_dir: str) -> int | None:
    rounds = [
        int(name.split("-", 1)[1])
        for name in storage.list_children(spark, state_dir)
        if name.startswith("round-")
    ]
    for r in sorted(rounds, reverse=True):
        if storage.is_complete(spark, _round_path(state_dir, r)):
            return r
    return None


def _write_round(df: DataFrame, state_dir: str, r: int) -> tuple[DataFrame, int]:
    """Store round ``r`` and return it read back with its row count, which
    is observed during the write instead of by a second job."""
    path = _round_path(state_dir, r)
    rows = Observation(f"round-{r}")
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), rows.get["n"]


def _same_set(a: DataFrame, b: DataFrame, cols: list[str]) -> bool:
    """Exact set equality of two duplicate-free tables, in one shuffle."""
    tagged = a.select(*cols, F.lit(1).alias("side")).unionByName(b.select(*cols, F.lit(2).alias("side")))
    mismatched = tagged.groupBy(*cols).agg(F.sum("side").alias("s")).where(F.col("s") != 3)
    return mismatched.isEmpty()


def _is_star_forest(e: DataFrame) -> bool:
    """Whether duplicate-free ``(hi, lo)`` links form stars: every ``hi`` has
    exactly one ``lo`` and no ``lo`` is itself a ``hi``. Each star is then
    centred on its smallest vertex and another round changes nothing. One
    shuffle, with map-side combining, so a hot centre is not one task."""
    ends = e.select(F.col("hi").alias("v"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("v"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    per_vertex = ends.groupBy("v").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    return per_vertex.where((F.col("h") > 1) | ((F.col("h") == 1) & (F.col("l") == 1))).isEmpty()


#: Leaves are set aside when a round keeps at least this share of the links.
SLOW_ROUND = 0.85

#: With fewer links, the extra jobs cost more than the smaller rounds save.
LINKS_WORTH_SPLITTING = 100_000


def _set_leaves_aside(links: DataFrame, low: str, high: str, state_dir: str, r: int) -> tuple[DataFrame, int]:
    """Split the links of round ``r`` into leaves, stored once for the run, and the rest.

    A leaf has one link, to a smaller vertex. It follows that vertex wherever it
    goes and is never the smallest of its component, so no round needs it.
    """
    spark = links.sparkSession
    ends = links.select(F.col(high).alias(high), F.col(low).alias("other")).unionByName(
        links.select(F.col(low).alias(high), F.lit(None).cast("bigint").alias("other"))
    )
    per_vertex = ends.groupBy(high).agg(F.count(F.lit(1)).alias("n"), F.min("other").alias(low))
    leaf = (F.col("n") == 1) & F.col(low).isNotNull()
    per_vertex.where(leaf).select(low, high).write.mode("overwrite").parquet(f"{state_dir}/leaves-{r:05d}")
    leaves = spark.read.parquet(f"{state_dir}/leaves-{r:05d}")
    path = f"{state_dir}/rest-{r:05d}"
    links.join(leaves.select(high), high, "left_anti").select(*links.columns).write.mode("overwrite").parquet(path)
    rest = spark.read.parquet(path)
    return rest, rest.count()


def _with_leaves(links: DataFrame, low: str, high: str, state_dir: str) -> DataFrame:
    """Final links, those of the leaves set aside included: each leaf is linked
    to the root that its vertex has found."""
    spark = links.sparkSession
    stored = [n for n in storage.list_children(spark, state_dir) if n.startswith("rest-")]
    done = [n for n in stored if storage.is_complete(spark, f"{state_dir}/{n}")]
    if not done:
        return links
    leaves = spark.read.parquet(f"{state_dir}/{done[0].replace('rest', 'leaves')}")
    moved = links.where(F.col(low) != F.col(high)).select(F.col(high).alias(low), F.col(low).alias("_root"))
    followed = leaves.join(moved, low, "left").select(F.coalesce("_root", low).alias(low), high)
    return links.unionByName(followed)


def _run_rounds(
    spark, state_dir: str, seed, step, converged, max_iter: int, what: str, low: str = "lo", high: str = "hi"
) -> DataFrame:
    """Run ``step`` from ``seed`` to a fixed point, one stored table per round.

    The state is a table of distinct links from the vertex ``high`` to the
    vertex ``low``, which is not larger. Returned are the final links.

    ``step(current, folder)`` returns the next state; an intermediate result
    that it reads several times is stored in ``folder``.
    ``converged(previous, latest)`` is the exact fixed-point test, asked only
    when both rounds have the same number of rows.
    Resumes after the last completed round under ``state_dir``; the marker
    ``_CONVERGED`` records the round at which the state stopped changing.
    """
    done = storage.read_text(spark, f"{state_dir}/_CONVERGED")
    if done is not None:
        return _with_leaves(spark.read.parquet(_round_path(state_dir, int(done))), low, high, state_dir)
    last = _last_complete_round(spark, state_dir)
    if last is None:
        current, n_current = _write_round(seed(), state_dir, 0)
        last = 0
    else:
        rest = f"{state_dir}/rest-{last:05d}"
        current = spark.read.parquet(rest if storage.is_complete(spark, rest) else _round_path(state_dir, last))
        n_current = current.count()
        LOG.info("%s: resuming after round %d", what, last)
    settled = any(n.startswith("rest-") for n in storage.list_children(spark, state_dir))
    while True:
        if last >= max_iter:
            raise NotConvergedError(f"{what} did not converge within {max_iter} rounds")
        nxt, n_next = _write_round(step(current, f"{state_dir}/within-{last + 1:05d}"), state_dir, last + 1)
        last += 1
        if n_next == n_current and converged(current, nxt):
            storage.write_text(spark, f"{state_dir}/_CONVERGED", str(last))
            LOG.info("%s: converged after %d rounds", what, last)
            return _with_leaves(nxt, low, high, state_dir)
        slow = last > 2 and SLOW_ROUND * n_current <= n_next <= n_current
        if slow and not settled and n_next >= LINKS_WORTH_SPLITTING:
            nxt, n_next = _set_leaves_aside(nxt, low, high, state_dir, last)
            settled = True
        current, n_current = nxt, n_next


def repeat_rounds(spark, state_dir: str, seed, step, finished) -> DataFrame:
    """Run ``step`` from ``seed`` until ``finished(round, state)``, one stored
    table per round; a stopped run goes on after its last completed round."""
    last = _last_complete_round(spark, state_dir)
    if last is None:
        last, current = 0, _write_round(seed(), state_dir, 0)[0]
    else:
        current = spark.read.parquet(_round_path(state_dir, last))
    while not finished(last, current):
        last, current = last + 1, _write_round(step(current), state_dir, last + 1)[0]
    return current


# --------------------------------------------------------------------------
# Connected components: large-star / small-star
# --------------------------------------------------------------------------


def _hashed(lookup: DataFrame) -> DataFrame:
    """Join by a hash table of this side, which has one row per key. A sorted join
    would hold all rows of a giant component's root in the memory of one task."""
    return lookup.hint("shuffle_hash")


def _star_seed(edges: DataFrame) -> DataFrame:
    """Distinct loop-free links stored as ``(hi, lo)`` with ``hi > lo``."""
    return (
        drop_self_loops(edges)
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )


def _smallest_lower_neighbour(e: DataFrame) -> DataFrame:
    return e.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every vertex to the smallest neighbour of each smaller neighbour:
    each edge ``(hi, lo)`` becomes ``(hi, m(lo))``, where ``m(u)`` is the
    smallest of ``u`` and its neighbours."""
    m = _hashed(lookup_side(_smallest_lower_neighbour(e).withColumnRenamed("hi", "lo")))
    return e.join(m, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them.

    Links are distinct, so exactly one link of a vertex leads to its smallest
    neighbour: that one stays, and every other one is moved there."""
    m = _hashed(lookup_side(_smallest_lower_neighbour(e)))
    moved = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
    return e.join(m, "hi").select(moved.alias("hi"), F.col("m").alias("lo")).distinct()


def _star_round(e: DataFrame, folder: str) -> DataFrame:
    """One large-star step then one small-star step. The large-star result
    feeds two branches of the small star, so it is stored instead of being
    recomputed for each. A stored table is read in as many tasks as its size
    asks for, where a cached one keeps every shuffle partition."""
    _large_star(e).write.mode("overwrite").parquet(folder)
    return _small_star(e.sparkSession.read.parquet(folder))


def stored_links(edges: DataFrame, state_dir: str) -> DataFrame:
    """The distinct ``(src, dst)`` pairs of a run, written once: the vertex
    dictionary and the first round then read neither the source again nor
    its repeated rows."""
    return storage.write_once(edges.select("src", "dst").distinct(), f"{state_dir}/links")


_INTEGRAL_TYPES = ("bigint", "int", "smallint", "tinyint")


def vertex_ids(edges: DataFrame, state_dir: str) -> DataFrame:
    """The stored vertex dictionary ``(v, id)`` of a run.

    Integer keys are their own ids. Other keys get bigint ids that increase
    with the key: the vertices are range-partitioned and sorted by key
    before ``monotonically_increasing_id``, so the smallest id of a component
    is its smallest key. Rounds then shuffle and aggregate 8-byte ids with
    hash aggregation instead of long names. The dictionary is written once
    per run, so ids stay fixed when a run resumes.
    """
    spark = edges.sparkSession
    path = f"{state_dir}/vertices"
    if not storage.is_complete(spark, path):
        vertices = graph_vertices(edges)
        if dict(edges.dtypes)["src"] in _INTEGRAL_TYPES:
            vertices = vertices.withColumn("id", F.col("v").cast("bigint"))
        else:
            vertices = vertices.repartitionByRange("v").sortWithinPartitions("v").withColumn(
                "id", F.monotonically_increasing_id()
            )
        vertices.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def to_ids(edges: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Edges ``(src, dst)`` rewritten to dictionary ids; integer keys need no dictionary."""
    if dict(edges.dtypes)["src"] in _INTEGRAL_TYPES:
        return edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"))
    src = ids.select(F.col("v").alias("src"), F.col("id").alias("src_id"))
    dst = ids.select(F.col("v").alias("dst"), F.col("id").alias("dst_id"))
    return edges.select("src", "dst").join(src, "src").join(dst, "dst").select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )


def from_ids(rows: DataFrame, ids: DataFrame, columns) -> DataFrame:
    """Replace id columns of ``rows`` by the keys they stand for."""
    for c in columns:
        mapping = ids.select(F.col("id").alias(c), F.col("v").alias(f"_{c}_key"))
        rows = rows.join(_hashed(mapping), c).drop(c).withColumnRenamed(f"_{c}_key", c)
    return rows


def connected_components(
    edges: DataFrame, state_dir: str | None = None, max_iter: int = DEFAULT_MAX_ITER
) -> DataFrame:
    """Weakly connected components of keyed edges: rows ``(v, component)``.

    Every key at an end of an edge gets the smallest key of its component;
    a key seen only on self-links is its own component. The result does not
    depend on row order, partitioning, repeated edges or direction.
    """
    spark = edges.sparkSession
    state_dir = state_dir or storage.new_state_dir(spark, "components")
    edges = stored_links(edges, state_dir)
    ids = vertex_ids(edges, state_dir)
    id_edges = to_ids(edges, ids)
    stars = _run_rounds(
        spark,
        state_dir,
        seed=lambda: _star_seed(id_edges),
        step=_star_round,
        converged=lambda previous, latest: _is_star_forest(latest),
        max_iter=max_iter,
        what="connected components",
    )
    root = _smallest_lower_neighbour(stars).withColumnRenamed("hi", "id")
    labelled = ids.join(root, "id", "left").select("v", F.coalesce("m", "id").alias("component"))
    key_type = dict(edges.dtypes)["src"]
    if key_type in _INTEGRAL_TYPES:
        return labelled.select("v", F.col("component").cast(key_type).alias("component"))
    # Stored, the labels are no longer partitioned by component, so a later count of a giant one is spread.
    path = f"{state_dir}/labels"
    if not storage.is_complete(spark, path):
        from_ids(labelled, ids, ["component"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Hash-to-Min clusters
# --------------------------------------------------------------------------


def _both_ways(state: DataFrame) -> DataFrame:
    """Each link ``(v, member)`` in both directions, a vertex's link to itself once."""
    there = F.struct("v", "member")
    back = F.struct(F.col("member").alias("v"), F.col("v").alias("member"))
    return state.select(F.inline(F.when(F.col("v") == F.col("member"), F.array(there)).otherwise(F.array(there, back))))


def _hash_to_min_step(state: DataFrame) -> DataFrame:
    """Each vertex sends its cluster to the cluster's minimum and that
    minimum to every member; the new cluster is the union received.

    Whatever is sent goes both ways, so clusters are symmetric, and a state
    holds each pair once, as ``(v, member)`` with ``v`` not larger. The members of a
    giant cluster only stream through the task that joins them: nothing is sorted
    there, and repeats are removed after the shuffle.
    """
    rows = _both_ways(state)
    lo = _hashed(lookup_side(rows.groupBy("v").agg(F.min("member").alias("lo"))))
    sent = rows.join(lo, "v").select(F.col("lo").alias("v"), "member")
    return sent.repartition("v", "member").distinct()


def hash_to_min_rows(
    edges: DataFrame, state_dir: str | None = None, max_iter: int = DEFAULT_MAX_ITER
) -> DataFrame:
    """Converged Hash-to-Min clusters as ``(v, member)`` rows.

    At the fixed point the smallest vertex of each component holds the whole
    component and every other vertex holds only that root. Keys seen only on
    self-links are absent.
    """
    spark = edges.sparkSession
    state_dir = state_dir or storage.new_state_dir(spark, "clusters")
    edges = stored_links(edges, state_dir)
    key_type = dict(edges.dtypes)["src"]
    ids = None if key_type in _INTEGRAL_TYPES else vertex_ids(edges, state_dir)
    id_edges = to_ids(edges, ids)
    rows = _run_rounds(
        spark,
        state_dir,
        seed=lambda: neighborhoods(id_edges).where(F.col("v") <= F.col("member")),
        step=lambda state, folder: _hash_to_min_step(state),
        converged=lambda previous, latest: _same_set(previous, latest, ["v", "member"]),
        max_iter=max_iter,
        what="hash-to-min clusters",
        low="v",
        high="member",
    )
    if ids is None:
        rows = _both_ways(rows)
        return rows.select(F.col("v").cast(key_type).alias("v"), F.col("member").cast(key_type).alias("member"))
    return _both_ways(from_ids(rows, ids, ["v", "member"]))


def hash_to_min_clusters(
    edges: DataFrame, state_dir: str | None = None, max_iter: int = DEFAULT_MAX_ITER
) -> DataFrame:
    """Converged clusters ``(v, members)``, members sorted ascending.

    The member lists are built once, after convergence; a root's list holds
    its whole component, as the stored cluster format requires.
    """
    rows = hash_to_min_rows(edges, state_dir, max_iter)
    return rows.groupBy("v").agg(F.array_sort(F.collect_list("member")).alias("members"))


def cluster_membership(clusters: DataFrame) -> DataFrame:
    """Expand stored clusters ``(v, members)`` to ``(v, component)`` rows.

    Only root rows count: those whose ``v`` is the smallest of its members.
    """
    roots = clusters.where(F.col("v") == F.array_min("members"))
    return roots.select(F.explode("members").alias("member"), F.col("v").alias("component")).select(
        F.col("member").alias("v"), "component"
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """Vertex count per component label."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct directed key pairs grouped by their source's component:
    ``(component, vertex_count, src, dst)`` with the true vertex count."""
    pairs = edges.select("src", "dst").distinct()
    src_labels = labels.select(F.col("v").alias("src"), "component")
    counts = lookup_side(component_sizes(labels).withColumnRenamed("size", "vertex_count"))
    return pairs.join(lookup_side(src_labels), "src").join(counts, "component").select(
        "component", "vertex_count", "src", "dst"
    )


def component_size_histogram(labels: DataFrame) -> DataFrame:
    """Number of components of each size."""
    return component_sizes(labels).groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


def largest_components(labels: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest components by vertex count, ties by label.

    A global top-k: Spark keeps ``n`` rows per task and merges them, so the
    ranking never sorts the whole component table.
    """
    top = component_sizes(labels).orderBy(F.col("size").desc(), F.col("component").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("size").desc(), F.col("component").asc()))
    return top.select(rank.cast("bigint").alias("rank"), "component", "size")
