"""Identity jobs over a dataset folder: key edges, derive and recover ids.

Each function takes ``(spark, root)`` and returns a lazy DataFrame; the
``*_SQL`` constants restate the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.hashing import hash32 as hash32_col
from linkloom.functions.text import clean_name, name_key
from linkloom.operators import clean, graph, identity, resolution
from linkloom.plans.cleaning import MERGED_ACCOUNTS_SQL, MERGED_REPOSTS_SQL
from linkloom.plans.components import components_sql
from linkloom.plans.sqlparts import hash32, ident, key, name, trim
from linkloom.sources.storage import new_state_dir, write_once
from linkloom.sources.tables import read_table


def _merged(spark: SparkSession, root: str):
    edges = clean.merge_repeated_reposts(read_table(spark, root, "reposts"))
    accounts = clean.merge_repeated_accounts(read_table(spark, root, "accounts"))
    return edges, accounts


def key_reposts_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every repost row as a graph edge keyed by normalized names."""
    return identity.key_reposts(read_table(spark, root, "reposts"), key="name")


KEY_REPOSTS_BY_NAME_SQL = f"""
SELECT {trim('edge_key')} AS edge_key, {key('src_name')} AS src, {key('dst_name')} AS dst, weight FROM reposts
"""


def key_reposts_by_hash32(spark: SparkSession, root: str) -> DataFrame:
    """Every repost row as a graph edge keyed by 32-bit name hashes."""
    return identity.key_reposts(read_table(spark, root, "reposts"), key="hash32")


KEY_REPOSTS_BY_HASH32_SQL = f"""
SELECT edge_key, {hash32('s')} AS src, {hash32('d')} AS dst, weight
FROM (SELECT {trim('edge_key')} AS edge_key, {key('src_name')} AS s, {key('dst_name')} AS d, weight FROM reposts)
"""


def drop_self_loops(spark: SparkSession, root: str) -> DataFrame:
    """Keyed repost edges whose ends have different name keys."""
    return graph.drop_self_loops(identity.key_reposts(read_table(spark, root, "reposts")))


DROP_SELF_LOOPS_SQL = f"""
SELECT * FROM ({KEY_REPOSTS_BY_NAME_SQL}) WHERE src <> dst
"""


def vertex_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One id and display name per name key, from both ends of every row."""
    return identity.vertex_dictionary(read_table(spark, root, "reposts"))


def _dictionary_sql(source: str) -> str:
    return f"""
SELECT v AS key, e.id AS id, e.name AS name FROM (
  SELECT v, min({{'unknown': id = '0', 'name': name, 'id': id}}) AS e FROM (
    SELECT {key('src_name')} AS v, {ident('src_id')} AS id, {name('src_name')} AS name FROM ({source})
    UNION ALL
    SELECT {key('dst_name')}, {ident('dst_id')}, {name('dst_name')} FROM ({source}))
  GROUP BY v)
"""


VERTEX_DICTIONARY_SQL = _dictionary_sql("SELECT * FROM reposts")


def recover_repost_ids(spark: SparkSession, root: str) -> DataFrame:
    """Merged reposts with both ends rewritten by name key: the account
    table's id when it has the key, else the best id seen on edges."""
    edges, accounts = _merged(spark, root)
    return identity.recover_ids(edges, accounts)


_LOOKUP_SQL = f"""
SELECT {key('name')} AS v, min({{'unknown': id = '0', 'id': id}}).id AS found_id
FROM ({MERGED_ACCOUNTS_SQL}) GROUP BY 1
"""

RECOVER_REPOST_IDS_SQL = f"""
WITH e AS ({MERGED_REPOSTS_SQL}),
     d AS ({_dictionary_sql('SELECT * FROM e')}),
     l AS ({_LOOKUP_SQL}),
     r AS (SELECT d.key, coalesce(l.found_id, d.id) AS id, d.name FROM d LEFT JOIN l ON d.key = l.v)
SELECT e.edge_key, s.id AS src_id, s.name AS src_name, t.id AS dst_id, t.name AS dst_name, e.weight
FROM e JOIN r s ON s.key = {key('e.src_name')} JOIN r t ON t.key = {key('e.dst_name')}
"""


def unresolved_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints of merged reposts whose name key the merged account table
    lacks, as zero-post account rows."""
    edges, accounts = _merged(spark, root)
    return identity.unresolved_vertices(edges, accounts)


UNRESOLVED_ACCOUNTS_SQL = f"""
WITH e AS ({MERGED_REPOSTS_SQL}), d AS ({_dictionary_sql('SELECT * FROM e')}), l AS ({_LOOKUP_SQL})
SELECT d.id, d.name, CAST(0 AS BIGINT) AS posts FROM d WHERE d.key NOT IN (SELECT v FROM l)
"""


def fill_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Merged reposts with only unknown ids filled, by exact name."""
    edges, accounts = _merged(spark, root)
    return identity.fill_missing_ids(edges, accounts)


FILL_MISSING_IDS_SQL = f"""
WITH e AS ({MERGED_REPOSTS_SQL}),
     l AS (SELECT name, min({{'unknown': id = '0', 'id': id}}).id AS found_id FROM ({MERGED_ACCOUNTS_SQL}) GROUP BY 1)
SELECT e.edge_key,
       CASE WHEN e.src_id = '0' THEN coalesce(s.found_id, '0') ELSE e.src_id END AS src_id, e.src_name,
       CASE WHEN e.dst_id = '0' THEN coalesce(t.found_id, '0') ELSE e.dst_id END AS dst_id, e.dst_name,
       e.weight
FROM e LEFT JOIN l s ON s.name = e.src_name LEFT JOIN l t ON t.name = e.dst_name
"""


def recovered_id_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audit of id recovery: every merged endpoint whose id changed."""
    edges, accounts = _merged(spark, root)
    recovered = identity.recover_ids(edges, accounts)
    before = edges.select("edge_key", F.col("src_id").alias("old_src"), F.col("dst_id").alias("old_dst"))
    after = recovered.select("edge_key", F.col("src_id").alias("new_src"), F.col("dst_id").alias("new_dst"))
    both = before.join(after, "edge_key")
    ends = both.select(
        "edge_key",
        F.inline(
            F.array(
                F.struct(F.lit("src").alias("end"), F.col("old_src").alias("old_id"), F.col("new_src").alias("new_id")),
                F.struct(F.lit("dst").alias("end"), F.col("old_dst").alias("old_id"), F.col("new_dst").alias("new_id")),
            )
        ),
    )
    return ends.where(F.col("old_id") != F.col("new_id"))


RECOVERED_ID_CHANGES_SQL = f"""
WITH m AS ({MERGED_REPOSTS_SQL}), r AS ({RECOVER_REPOST_IDS_SQL})
SELECT m.edge_key, 'src' AS "end", m.src_id AS old_id, r.src_id AS new_id
FROM m JOIN r USING (edge_key) WHERE m.src_id <> r.src_id
UNION ALL
SELECT m.edge_key, 'dst', m.dst_id, r.dst_id FROM m JOIN r USING (edge_key) WHERE m.dst_id <> r.dst_id
"""


def account_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct trimmed account name with its key and 32-bit hash."""
    names = read_table(spark, root, "accounts").select(clean_name("name").alias("name")).distinct()
    return names.select("name", name_key("name").alias("key")).select("name", "key", hash32_col("key").alias("hash32"))


ACCOUNT_NAME_KEYS_SQL = f"""
SELECT name, k AS key, {hash32('k')} AS hash32
FROM (SELECT DISTINCT {name('name')} AS name, {key('name')} AS k FROM accounts)
"""


def _records(spark: SparkSession, root: str) -> DataFrame:
    return resolution.account_records(read_table(spark, root, "accounts"), read_table(spark, root, "reposts"))


def resolve_account_identities(spark: SparkSession, root: str) -> DataFrame:
    """The account that every known id and name key of both exports belongs to."""
    return resolution.resolve_identities(_records(spark, root))


_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT {trim(i)} AS id, {name(n)} AS name, {key(n)} AS k, {posts} AS posts, {seen} AS seen FROM {table}"
    for i, n, posts, seen, table in (
        ("id", "name", "coalesce(posts, 0)", "NULL::TIMESTAMPTZ", "accounts"),
        ("src_id", "src_name", "0", "crawled_at", "reposts"),
        ("dst_id", "dst_name", "0", "crawled_at", "reposts"),
    )
)
_KNOWN_RECORDS_SQL = f"""
SELECT CASE WHEN regexp_full_match(id, '[0-9]*[1-9][0-9]*') THEN id END AS id, name, k, posts, seen
FROM ({_RECORDS_SQL}) WHERE name <> ''
"""

RESOLVE_ACCOUNT_IDENTITIES_SQL = f"""
SELECT CASE WHEN v[1] = 'a' THEN 'name' ELSE 'id' END AS kind, v[2:] AS value, component[2:] AS account
FROM ({components_sql(f"SELECT DISTINCT 'a' || k AS src, coalesce('b' || id, 'a' || k) AS dst FROM ({_KNOWN_RECORDS_SQL})")})
"""


def account_master_records(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One master record per real account. The records and the lookup from every id
    and name key to its account are kept as the tables ``records`` and ``lookup``
    under ``state_dir``."""
    state_dir = state_dir or new_state_dir(spark, "master-records")
    records = _records(spark, root)
    lookup = write_once(resolution.resolve_identities(records), f"{state_dir}/lookup")
    return write_once(resolution.master_records(records, lookup), f"{state_dir}/records")


ACCOUNT_MASTER_RECORDS_SQL = f"""
WITH r AS ({_KNOWN_RECORDS_SQL}), l AS ({RESOLVE_ACCOUNT_IDENTITIES_SQL}),
     a AS (SELECT l.account, r.* FROM r JOIN l ON l.kind = 'name' AND l.value = r.k),
     i AS (SELECT account, id, row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, id) AS p
           FROM a WHERE id IS NOT NULL GROUP BY account, id),
     n AS (SELECT account, name, row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, name) AS p
           FROM a GROUP BY account, name)
SELECT account, coalesce(any_value(i.id), '0') AS id, any_value(n.name) AS name, count(DISTINCT a.id) AS n_ids,
       count(DISTINCT k) AS n_names, CAST(sum(posts) AS BIGINT) AS posts, min(seen) AS first_seen, max(seen) AS last_seen
FROM a JOIN n USING (account) LEFT JOIN i USING (account) WHERE n.p = 1 AND coalesce(i.p, 1) = 1 GROUP BY account
"""
