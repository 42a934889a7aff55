"""Start one streaming job as a standalone application.

    python -m vitrine.streaming sales --source broker:9092/shop-events --format kafka \\
        --root s3a://bucket/shop --trigger "10 seconds" --endpoint http://store:9000

On a cluster, ship the package with ``spark-submit --py-files vitrine.zip``
and submit this file with the same arguments.

Jobs: sales (closed revenue windows), alerts, raw (the raw archive), stock
(stock-level upserts), stock-history (versions of stock levels, merged from the
raw archive), daily (the daily roll-up), feed (dashboard messages), quarantine,
late-sales, dedup, sliding (sliding revenue windows), counts, heavy-hitters,
sessions and crossings; ``lake`` runs those behind every table at once. The
source, table root and trigger are settings; each job keeps its own checkpoint
under the table root, so starting it again resumes where it stopped.
"""

from __future__ import annotations

import argparse

from vitrine.session import use_utc
from vitrine.sources.connectors import object_store_settings, session, state_store_settings
from vitrine.sources.tables import TableStore
from vitrine.sources.topic import read_record_stream
from vitrine.streaming import jobs, lake

DEFAULT_TRIGGERS = {"sales": jobs.SALES_TRIGGER}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="vitrine.streaming", description="Run one streaming job.")
    parser.add_argument("job", choices=["lake", *sorted(lake.STARTERS)])
    parser.add_argument("--source", required=True, help="folder of records or JSON lines, or servers/topic for kafka")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "kafka"])
    parser.add_argument("--root", required=True, help="table root: a local path, hdfs:// or s3a:// URI")
    parser.add_argument("--table-format", default="parquet", choices=["parquet", "delta"])
    parser.add_argument("--trigger", default=None, help="'availableNow', 'once' or an interval such as '10 seconds'")
    parser.add_argument("--starting-offsets", default="earliest")
    parser.add_argument("--endpoint", default=None, help="S3-compatible endpoint for s3a:// roots")
    parser.add_argument("--state-store", default="default", choices=["default", "rocksdb"])
    parser.add_argument(
        "--state-partitions", type=int, default=None, help="state partitions of a stateful job, fixed at its first start"
    )
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    settings = object_store_settings(args.endpoint) if args.endpoint else {}
    settings.update(state_store_settings(args.state_store))
    spark = use_utc(session(f"vitrine-{args.job}", settings))
    records = read_record_stream(spark, args.source, args.format, starting_offsets=args.starting_offsets)
    store = TableStore(spark, args.root, args.table_format)
    trigger = args.trigger if args.trigger is not None else DEFAULT_TRIGGERS.get(args.job)
    if args.job == "lake":
        lake.refresh(records, store, trigger, args.state_partitions)
        return
    lake.STARTERS[args.job](records, store, trigger, args.state_partitions).awaitTermination()


if __name__ == "__main__":
    main()
