"""Builders for small test inputs: topic records from payload texts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.topic import RECORD_SCHEMA

BASE = dt.datetime(2025, 6, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def records(spark: SparkSession, payloads: list[str | None], start: dt.datetime = BASE) -> DataFrame:
    """Topic records, one per payload, arriving a second apart."""
    rows = [
        (i + 1, "shop-events", 0, i, start + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
