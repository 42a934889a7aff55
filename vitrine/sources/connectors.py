"""Connector settings: object-store tables and the Kafka topic.

Tables and checkpoints can live under one bucket of an S3-compatible store
reached through Hadoop's ``s3a`` file system with path-style access; the
event topic is read and written with Spark's Kafka source and sink. Both need
their connector packages (``hadoop-aws``, ``spark-sql-kafka``) on the cluster;
these helpers only build the settings, so they can be checked anywhere.
Credentials are never put in code: they come from the named environment
variables, or from the cluster's default credential chain when unset.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def object_store_settings(
    endpoint: str,
    path_style: bool = True,
    ssl: bool | None = None,
    access_key_env: str = "AWS_ACCESS_KEY_ID",
    secret_key_env: str = "AWS_SECRET_ACCESS_KEY",
) -> dict[str, str]:
    """Spark settings for ``s3a://`` tables on an S3-compatible endpoint."""
    settings = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if ssl is None:
        ssl = endpoint.startswith("https://")
    settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(ssl).lower()
    access, secret = os.environ.get(access_key_env), os.environ.get(secret_key_env)
    if access and secret:
        settings["spark.hadoop.fs.s3a.access.key"] = access
        settings["spark.hadoop.fs.s3a.secret.key"] = secret
    return settings


def kafka_options(
    bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **extra: str
) -> dict[str, str]:
    """Reader options for one topic; 'earliest' replays history, 'latest' takes new records only."""
    if starting_offsets not in ("earliest", "latest") and not starting_offsets.startswith("{"):
        raise ValueError("starting_offsets is 'earliest', 'latest' or a JSON offset map")
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    options.update(extra)
    return options


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_store_settings(kind: str = "default") -> dict[str, str]:
    """State-store settings: 'rocksdb' keeps streaming state off the JVM heap.

    Worth it for jobs whose state grows with the number of keys (stock levels
    per product and warehouse, crossing state, dedup ids) rather than with a
    watermark-bounded window.
    """
    if kind == "default":
        return {}
    if kind == "rocksdb":
        return {
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
    raise ValueError("state store is 'default' or 'rocksdb'")


def session(app_name: str, settings: dict[str, str] | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, AQE and the given connector settings."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
