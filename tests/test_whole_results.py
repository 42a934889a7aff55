"""Results that must stay whole: payloads with text after the event, ranks of many rows, repeated appends and batches.

All payloads here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators.events import parse_events, quarantine
from vitrine.operators.ranking import global_row_number
from vitrine.streaming import jobs

EVENT = '{"event_id":"a","event_type":"sale","timestamp":"2025-06-02T01:02:03","total":50.5,"platform":"Amazon"}'
RECORDS = "record_id bigint, topic string, topic_partition int, topic_offset bigint, broker_ts timestamp, payload string"


@pytest.mark.parametrize("after", ["garbage", EVENT, f",{EVENT}", "}", "]}", "]"])
def test_text_after_the_event_is_corrupt(spark, after):
    df = spark.createDataFrame([(1, None, EVENT + after)], "record_id bigint, broker_ts timestamp, payload string")
    row = parse_events(df).first()
    assert row.is_corrupt and row.event_id is None and row.total is None
    assert parse_events(df, fields=["total"]).first().total is None
    assert quarantine(df).first().reason == "not_json"


def test_global_rank_of_many_rows_with_more_columns(spark, scratch):
    n = 500_000
    df = spark.range(n).select("id", F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    global_row_number(df, [F.col("key"), F.col("id")]).write.parquet(f"{scratch}/ranked")
    ranked = spark.read.parquet(f"{scratch}/ranked")
    found = ranked.agg(F.count("id"), F.count_distinct("id"), F.count_distinct("row_index"), F.min("row_index"), F.max("row_index")).first()
    assert tuple(found) == (n, n, n, 1, n)
    assert ranked.select(F.corr(F.col("key").cast("double"), "row_index")).first()[0] > 0.999


def hourly(spark, hours):
    rows = [(h * 10 + i, "t", 0, h * 10 + i, dt.datetime(2025, 6, 2, h), EVENT) for h in hours for i in range(2)]
    return spark.createDataFrame(rows, RECORDS)


def test_later_appends_keep_older_versions(spark, scratch):
    archive = jobs.VersionedArchive(os.path.join(scratch, "versions"))
    archive.append_by_hour(hourly(spark, [1, 2]))
    archive.append_by_hour(hourly(spark, [3, 4]))
    archive.append_by_hour(hourly(spark, [3, 4]))
    assert [archive.read_as_of(spark, v).count() for v in (0, 1, 2, 3, 99)] == [2, 4, 6, 8, 8]
