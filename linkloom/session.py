"""Spark settings the jobs are designed around.

The jobs never force a broadcast or a partition count; they rely on
adaptive query execution to size shuffles, to broadcast only sides whose
measured size is small, and to split join partitions swollen by a hot
account (one account may be the target of a large share of all reposts).
Streaming jobs keep their state in RocksDB so it spills to local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the recommended settings to a session builder. They take
    precedence over cluster defaults; configure the builder yourself where
    other values are wanted. The state store provider must stay the same for
    the life of a streaming checkpoint."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def session(app_name: str = "linkloom") -> SparkSession:
    """A session with the recommended settings, unless one already runs."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return apply_recommended_conf(SparkSession.builder.appName(app_name)).getOrCreate()
