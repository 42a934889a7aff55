"""Named serving tables under one root folder (local path, HDFS or object store).

``TableStore`` resolves the five table names to storage paths, keeps one
checkpoint folder per job, reads a known but unwritten table as an empty
frame with its schema, and raises on unknown names. The storage format is a
parameter: ``parquet`` works everywhere; ``delta`` needs the Delta Lake
package on the cluster.

A table replaced as a whole (``replace``) is written to a new generation
folder first; only after that write has committed is an empty marker file
``_committed-<generation>`` created. Readers use the newest committed
generation, so they see the old table or the new one, never a partial one,
and nothing is renamed or deleted in place. On Delta, a replacement is one
overwrite commit, so earlier versions stay readable.

A stream always writes to the table's own folder. A batch rebuild of
``sales_realtime`` is kept beside it, and so are packed files of ``raw_events``: readers take the rebuilt windows and the
streamed windows that end after them. A table with one row per key
(``upsert``) is small beside the events, so each micro-batch replaces it. Of the
copies that a stream has made, only the newest ``KEPT_COPIES`` stay.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.events import EVENT_FIELDS

_TS = T.TimestampType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "sales_realtime": _schema(
        [("platform", T.StringType()), ("window_start", _TS), ("window_end", _TS), ("total_revenue", T.DoubleType())]
    ),
    "sales_daily": _schema([("sale_date", T.DateType()), ("platform", T.StringType()), ("total_revenue", T.DoubleType())]),
    "alerts": _schema(
        [
            ("timestamp", _TS),
            ("platform", T.StringType()),
            ("alert_type", T.StringType()),
            ("message", T.StringType()),
            ("event_id", T.StringType()),
        ]
    ),
    "stock_levels": _schema(
        [
            ("platform", T.StringType()),
            ("product_name", T.StringType()),
            ("warehouse", T.StringType()),
            ("stock_quantity", T.IntegerType()),
            ("updated_at", _TS),
        ]
    ),
    "raw_events": _schema(
        [("record_id", T.LongType()), ("broker_ts", _TS), ("payload", T.StringType()), ("event_id", T.StringType())]
        + [("event_time", _TS)]
        + [(n, t) for n, t in EVENT_FIELDS if n not in ("event_id", "timestamp")]
        + [("is_corrupt", T.BooleanType()), ("event_date", T.DateType())]
    ),
}

COMMIT_PREFIX = "_committed-"
REBUILT_WINDOWS = "sales_realtime_rebuilt"
PACKED_EVENTS = "raw_events_packed"
PACKED_DATES = "raw_events_packed_dates"
PACKED_DATES_SCHEMA = "event_date date, run bigint, upto bigint"

# Keyed tables: key columns, and the order in which the greatest row of a key is its current one.
KEYED_TABLES = {"stock_levels": (["platform", "product_name", "warehouse"], ["updated_at", "event_id", "stock_quantity"])}
KEPT_COPIES = 10  # a reader that started on an older copy can finish while newer ones are written


class TableStore:
    """Serving tables and job checkpoints under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._copies: dict[str, list[str]] = {}  # generations that this store has written for its streams

    # paths -------------------------------------------------------------------
    def _known(self, name: str) -> str:
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"unknown table {name!r}; known tables: {sorted(TABLE_SCHEMAS)}")
        return name

    def base(self, name: str) -> str:
        return f"{self.root}/{self._known(name)}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/_checkpoints/{job}"

    def side_path(self, name: str) -> str:
        """Folder of a job's own output that is not one of the serving tables."""
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        """Whether a path exists in its file system."""
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _latest_generation(self, base: str) -> str | None:
        if self.fmt == "delta":
            return None
        fs, hpath = self._fs(base)
        if not fs.exists(hpath):
            return None
        marks = [str(st.getPath().getName()) for st in fs.listStatus(hpath)]
        done = sorted(m[len(COMMIT_PREFIX) :] for m in marks if m.startswith(COMMIT_PREFIX))
        return done[-1] if done else None

    def path(self, name: str) -> str:
        """Current storage path of a table (its newest committed generation when replaced)."""
        base = self.base(name)
        generation = self._latest_generation(base)
        return f"{base}/{generation}" if generation else base

    def is_written(self, name: str) -> bool:
        path = self.path(name)
        if self.fmt == "delta":
            return self.exists(f"{path}/_delta_log")
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return False
        names = [str(st.getPath().getName()) for st in fs.listStatus(hpath)]
        return any(n in ("_spark_metadata", "_SUCCESS") or not n.startswith(("_", ".")) for n in names)

    # reads -------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """Current snapshot of a table; empty with its schema when not yet written."""
        schema = TABLE_SCHEMAS[self._known(name)]
        if name == "raw_events" and self.side_current(PACKED_DATES):
            packed, appended = self.archive_parts()
            return packed.unionByName(appended)
        if self.is_written(name):
            rows = self.spark.read.format(self.fmt).schema(schema).load(self.path(name)).select(*schema.fieldNames())
        else:
            rows = self.spark.createDataFrame([], schema)
        if name == "sales_realtime" and self.side_current(REBUILT_WINDOWS):
            rebuilt = self.read_side(REBUILT_WINDOWS, schema)
            last = rebuilt.agg(F.max("window_end")).scalar()
            rows = rebuilt.unionByName(rows.where(last.isNull() | (F.col("window_end") > last)))
        return rows

    def archive_parts(self) -> tuple[DataFrame, DataFrame]:
        """The raw archive's packed rows, and those in files that its stream has appended since.

        The stream's batches follow each other, so files are newer than those of
        all batches before. Each event date is read from the last run that packed it.
        """
        schema = TABLE_SCHEMAS["raw_events"]
        appended = self.spark.read.format(self.fmt).schema(schema).load(self.base("raw_events"))
        dates = self.read_side(PACKED_DATES, PACKED_DATES_SCHEMA).collect()  # one row for each date
        if not dates:
            return self.spark.createDataFrame([], schema), appended
        of_run: dict[int, Column] = {}
        for row in dates:
            of_run[row.run] = of_run.get(row.run, F.lit(False)) | F.col("event_date").eqNullSafe(F.lit(row.event_date))
        current = reduce(Column.__or__, ((F.col("run") == run) & its_dates for run, its_dates in of_run.items()))
        packed = self.spark.read.format(self.fmt).schema(T.StructType([*schema, T.StructField("run", T.LongType())]))
        packed = packed.load(self.side_path(PACKED_EVENTS)).where(current).select(*schema.fieldNames())
        newer = F.unix_millis("_metadata.file_modification_time") > max(row.upto for row in dates)
        return packed, appended.where(newer).select(*schema.fieldNames())

    def read_version(self, name: str, version: int) -> DataFrame:
        """A table as it stood after commit ``version`` (Delta time travel).

        Parquet tables keep no versions; the raw archive's appends are kept
        readable by ``vitrine.streaming.jobs.VersionedArchive`` instead.
        """
        if version < 0:
            raise ValueError("version must be >= 0")
        if self.fmt != "delta":
            raise ValueError("versioned reads need the delta format; use VersionedArchive for Parquet archives")
        schema = TABLE_SCHEMAS[self._known(name)]
        return (
            self.spark.read.format("delta").option("versionAsOf", str(version)).load(self.path(name)).select(*schema.fieldNames())
        )

    def read_sales_realtime(self) -> DataFrame:
        """Closed one-minute revenue windows per platform."""
        return self.read("sales_realtime")

    def read_alerts(self) -> DataFrame:
        """Every alert, with no lifecycle filter."""
        return self.read("alerts")

    def read_stock_levels(self) -> DataFrame:
        """Latest stock level per platform, product and warehouse."""
        return self.read("stock_levels")

    def read_stream(self, name: str) -> DataFrame:
        """A table as a stream of its appended rows; the table may still be unwritten."""
        schema = TABLE_SCHEMAS[self._known(name)]
        if self.fmt == "delta":
            return self.spark.readStream.format("delta").load(self.base(name)).select(*schema.fieldNames())
        fs, hpath = self._fs(self.base(name))
        fs.mkdirs(hpath)
        return self.spark.readStream.format(self.fmt).schema(schema).load(self.base(name))

    # job-owned tables ----------------------------------------------------------
    def side_current(self, name: str) -> str | None:
        """Current generation path of a job-owned table, or None when never written."""
        base = self.side_path(name)
        if self.fmt == "delta":
            return base if self.exists(f"{base}/_delta_log") else None
        generation = self._latest_generation(base)
        return f"{base}/{generation}" if generation else None

    def read_side(self, name: str, schema) -> DataFrame:
        """A job-owned table replaced as a whole; empty with ``schema`` when never written."""
        current = self.side_current(name)
        if current is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load(current)

    def replace_side(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write a new generation of a job-owned table and commit it."""
        return self._replace_at(self.side_path(name), df, partition_by)

    def replace_copy(self, df: DataFrame, base: str) -> None:
        """Replace a table once more in a stream, and remove the copies that it wrote long before."""
        path = self._replace_at(base, df)
        if path == base:  # Delta keeps and cleans up its own versions
            return
        copies = self._copies.setdefault(base, [])
        copies.append(path.removeprefix(f"{base}/"))
        for old in copies[:-KEPT_COPIES]:
            for name in (f"{COMMIT_PREFIX}{old}", old):
                fs, hpath = self._fs(f"{base}/{name}")
                fs.delete(hpath, True)
        del copies[:-KEPT_COPIES]

    # writes ------------------------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's new generation, then commit it."""
        return self._replace_at(self.base(name), df, partition_by)

    def replace_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a micro-batch's rows to a job-owned table; a replayed batch replaces its own rows."""
        writer = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.format(self.fmt).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").save(self.side_path(name))

    def upsert(self, rows: DataFrame, name: str) -> None:
        """Merge rows into a keyed table: of the rows of a key, the greatest in the table's order stays.

        Rows merged before change nothing, so a micro-batch can be replayed.
        """
        keys, order = KEYED_TABLES[name]
        if self.is_written(name):
            held = self.spark.read.format(self.fmt).schema(rows.schema).load(self.path(name))
            rows = rows.unionByName(held)
        latest = F.max_by(F.struct(*(c for c in rows.columns if c not in keys)), F.struct(*order)).alias("latest")
        merged = rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")
        self.replace_copy(merged, self.base(name))

    def _replace_at(self, base: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        if self.fmt == "delta":
            df.write.format("delta").mode("overwrite").partitionBy(*(partition_by or [])).save(base)
            return base
        generation = f"gen-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{base}/{generation}")
        fs, mark = self._fs(f"{base}/{COMMIT_PREFIX}{generation}")
        fs.create(mark, False).close()
        return f"{base}/{generation}"
