"""Connector settings and the job launcher's arguments (no broker or object store needed)."""

import pytest

from vitrine.sources.connectors import kafka_options, object_store_settings
from vitrine.streaming.__main__ import parse_args


def test_object_store_settings(monkeypatch):
    monkeypatch.delenv("AWS_ACCESS_KEY_ID", raising=False)
    s = object_store_settings("http://store:9000")
    assert s["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "spark.hadoop.fs.s3a.access.key" not in s
    # Made-up credentials for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "test-key")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "test-secret")
    assert object_store_settings("https://store")["spark.hadoop.fs.s3a.access.key"] == "test-key"


def test_kafka_options():
    o = kafka_options("broker:9092", "shop-events")
    assert o == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "shop-events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    assert kafka_options("b:1", "t", "latest")["startingOffsets"] == "latest"
    with pytest.raises(ValueError):
        kafka_options("b:1", "t", "yesterday")


def test_launcher_arguments():
    args = parse_args(["sales", "--source", "b:9092/shop-events", "--format", "kafka", "--root", "s3a://bucket/shop"])
    assert (args.job, args.format, args.root, args.trigger) == ("sales", "kafka", "s3a://bucket/shop", None)
    with pytest.raises(SystemExit):
        parse_args(["unknown", "--source", "x", "--root", "y"])


def test_named_reads(spark, scratch):
    from vitrine.sources.tables import TableStore

    store = TableStore(spark, scratch)
    assert store.read_alerts().count() == 0
    assert store.read_sales_realtime().columns == ["platform", "window_start", "window_end", "total_revenue"]
    assert store.read_stock_levels().columns == ["platform", "product_name", "warehouse", "stock_quantity", "updated_at"]


def test_launcher_runs_a_job_to_the_end(spark, small_dir, scratch):
    from vitrine.plans import reports
    from vitrine.sources.tables import TableStore
    from vitrine.streaming.__main__ import main

    main(["alerts", "--source", small_dir, "--root", scratch, "--trigger", "availableNow"])
    assert TableStore(spark, scratch).read_alerts().count() == reports.all_alerts(spark, small_dir).count()


def test_state_store_settings():
    from vitrine.sources.connectors import ROCKSDB_STATE_STORE, state_store_settings

    assert state_store_settings() == {}
    assert state_store_settings("rocksdb")["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_STATE_STORE
    with pytest.raises(ValueError):
        state_store_settings("memory")


def test_crossings_on_rocksdb_state(small_dir, scratch):
    """The RocksDB provider is a session setting; a fresh session runs the crossing stream on it."""
    import subprocess
    import sys
    import textwrap

    code = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {str(__import__("pathlib").Path(__file__).resolve().parents[1])!r})
        from pyspark.sql import SparkSession
        from vitrine.sources.connectors import state_store_settings
        builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
        for k, v in state_store_settings("rocksdb").items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
        from vitrine.sources.topic import read_record_stream
        from vitrine.streaming.jobs import run_to_end
        from vitrine.streaming.monitoring import crossing_stream, start_append
        from vitrine.plans import reports
        q = start_append(crossing_stream(read_record_stream(spark, {small_dir!r}, "parquet")), {scratch!r} + "/out",
                         {scratch!r} + "/cp", trigger="availableNow", state_partitions=2)
        run_to_end(q)
        got = spark.read.parquet({scratch!r} + "/out").count()
        want = reports.low_stock_crossings(spark, {small_dir!r}).count()
        print("COUNTS", got, want)
        assert got == want
        """
    )
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]


def test_versioned_reads_need_delta(spark, scratch):
    from vitrine.sources.tables import TableStore

    with pytest.raises(ValueError):
        TableStore(spark, scratch).read_version("raw_events", 0)
    with pytest.raises(ValueError):
        TableStore(spark, scratch, "delta").read_version("raw_events", -1)
