"""Event sources: topic records in batch or as a stream.

A topic record carries one JSON payload plus its broker coordinates. Three
physical sources give the same record columns:

* ``parquet``: an archived table of topic records (``record_id, topic,
  topic_partition, topic_offset, broker_ts, payload``);
* ``json``: a folder of JSON-line files, one payload per line;
* ``kafka``: a live topic (needs the Kafka connector on the cluster).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.connectors import kafka_options

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("topic_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, name: str = "event_log") -> DataFrame:
    """Batch read of archived topic records."""
    return read_table_file(spark, data_dir, name).select(*RECORD_COLUMNS)


def number_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each block (file, start) in the order they are read."""
    read: Counter = Counter()
    for batch in batches:
        blocks = batch.groupby(["file", "start"], sort=False)
        before = [read[block] for block in zip(batch["file"], batch["start"], strict=True)]
        yield batch.assign(line=blocks.cumcount() + before)
        read.update(blocks.size().to_dict())


def read_record_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    *,
    table: str = "event_log",
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Streaming read of topic records with the record columns.

    ``location`` is the data folder holding ``<table>.parquet`` (a folder of
    part files or a single file) for ``parquet``, a folder of JSON-line files
    for ``json``, and ``bootstrap.servers/topic`` for ``kafka``. Extra ``options`` pass through
    to the reader (for example ``kafka.security.protocol``). A topic record's id
    joins its partition and offset; a JSON line's id is a hash of its place in
    its file, so equal lines stay apart.
    """
    if fmt == "kafka":
        servers, _, topic = location.partition("/")
        raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting_offsets, **options)).load()
        return raw.select(
            F.shiftleft(F.col("partition").cast("bigint"), 44).bitwiseOR(F.col("offset")).alias("record_id"),
            F.col("topic"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("value").cast("string").alias("payload"),
        )
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    if fmt == "json":
        lines = reader.text(location).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        return lines.mapInPandas(number_lines, "value string, file string, start bigint, line bigint").select(
            F.xxhash64("file", "start", "line").alias("record_id"),
            F.lit(None).cast("string").alias("topic"),
            F.lit(None).cast("int").alias("topic_partition"),
            F.lit(None).cast("bigint").alias("topic_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("value").alias("payload"),
        )
    if fmt == "parquet":
        # A table written by Spark is a folder of part files: stream that folder.
        # A table stored as one file is picked out of its folder by name.
        table_dir = table_path(location, table)
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(table_dir)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
            return reader.schema(RECORD_SCHEMA).parquet(table_dir).select(*RECORD_COLUMNS)
        return (
            reader.schema(RECORD_SCHEMA)
            .option("pathGlobFilter", f"{table}.parquet")
            .parquet(location)
            .select(*RECORD_COLUMNS)
        )
    raise ValueError(f"unsupported event source format: {fmt!r}")
