"""Command line for schedulers: run a batch job, print its report, exit 1 when a gate fails.

    python -m rigwatch silver   --landing L --lake D
    python -m rigwatch gold     --landing L --lake D [--all-silver]
    python -m rigwatch refresh  --landing L --lake D
    python -m rigwatch gate     --landing L --lake D [--as-of T]
    python -m rigwatch publish  --landing L --lake D --table NAME [--jdbc-url U] [--as-of T]
    python -m rigwatch publish-files --telemetry F --work-orders F --failures F --landing L --lake D --table NAME
    python -m rigwatch load     --landing L --table NAME [--jdbc-url U] [--checked]
    python -m rigwatch ingest   --brokers HOST:PORT [--topic NAME] --lake D [--watermark "2 days"]
    python -m rigwatch ingest   --topic-files F --lake D
    python -m rigwatch compact  --lake D

``--landing`` is a folder of landing tables (Parquet), ``--lake`` the root of the
bronze, silver and gold layers and of the streaming checkpoints.  ``gold`` reads batch silver,
or that of both writers; after that, ``refresh`` adds new stream silver to gold.  ``publish-files`` runs the whole chain from raw export files, with only the rules from
``--landing``.  ``ingest`` follows a Kafka topic until it is stopped, or takes the records landed in a
folder and ends.  ``compact`` merges the small files of bronze and stream silver.  JDBC credentials
come from the ``--jdbc-user`` and ``--jdbc-password-env`` options.  Spark's web UI is
off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from rigwatch.operators.quality import GateResult, load_rules
from rigwatch.plans import batch, incremental
from rigwatch.plans.landing import Landing
from rigwatch.sources.serving import ServingTarget
from rigwatch.streaming.compaction import CompactedLayer
from rigwatch.streaming.ingest import IngestPaths, kafka_topic_stream, record_file_stream, run_ingest


def _target(args: argparse.Namespace) -> ServingTarget:
    properties = {}
    if args.jdbc_user:
        properties["user"] = args.jdbc_user
    if args.jdbc_password_env:
        properties["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        properties["driver"] = args.jdbc_driver
    return ServingTarget(args.table, jdbc_url=args.jdbc_url, jdbc_properties=properties, location=args.table_location)


def _report(result: GateResult) -> int:
    result.report.show(truncate=False)
    return 0 if result.passed else 1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rigwatch")
    parser.add_argument("job", choices=["silver", "gold", "refresh", "gate", "publish", "publish-files", "load", "ingest", "compact"])
    parser.add_argument("--landing")
    parser.add_argument("--lake")
    parser.add_argument("--all-silver", action="store_true", help="gold from the silver of both writers")
    parser.add_argument("--telemetry")
    parser.add_argument("--work-orders")
    parser.add_argument("--failures")
    parser.add_argument("--as-of")
    parser.add_argument("--table")
    parser.add_argument("--table-location")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--checked", action="store_true")
    parser.add_argument("--topic-files")
    parser.add_argument("--brokers")
    parser.add_argument("--topic", default="telemetry")
    parser.add_argument("--max-offsets", type=int, help="records of a micro-batch from Kafka")
    parser.add_argument("--watermark")
    parser.add_argument("--key-lifetime", type=float, metavar="DAYS", help="forget readings after so long, instead of a watermark")
    parser.add_argument("--heap-state", action="store_true", help="keep stream dedup state on the JVM heap, not in RocksDB")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI for this job")
    args = parser.parse_args(argv)

    # Jobs run headless; --ui turns Spark's web UI on.
    builder = SparkSession.builder.appName(f"rigwatch-{args.job}").config("spark.ui.enabled", str(args.ui).lower())
    spark = builder.getOrCreate()
    layers = batch.Layers(args.lake) if args.lake else None
    landing = Landing(spark, args.landing) if args.landing else None

    if args.job == "silver":
        batch.write_batch_silver(spark, landing.telemetry_lines(), layers)
        return 0
    if args.job == "gold" and args.all_silver:
        incremental.build_gold(spark, landing.work_orders(), landing.failures(), layers)
        return 0
    if args.job == "refresh":
        changed = incremental.refresh_gold(spark, landing.work_orders(), landing.failures(), layers)
        print(f"asset-days written: {changed.count()}")
        return 0
    if args.job == "gold":
        silver = spark.read.parquet(layers.batch_silver)
        batch.write_gold(spark, silver, landing.work_orders(), landing.failures(), layers)
        return 0
    if args.job == "gate":
        return _report(batch.run_quality_gate(spark, layers, load_rules(landing.expectations()), args.as_of))
    if args.job == "publish":
        result = batch.publish_checked_kpis(
            spark,
            landing.telemetry_lines(),
            landing.work_orders(),
            landing.failures(),
            load_rules(landing.expectations()),
            layers,
            _target(args),
            args.as_of,
        )
        return _report(result)
    if args.job == "publish-files":
        exports = (args.telemetry, args.work_orders, args.failures)
        rules = load_rules(landing.expectations())
        return _report(batch.publish_from_files(spark, *exports, rules, layers, _target(args), args.as_of))
    if args.job == "load":
        if args.checked:
            return _report(batch.load_serving_table_checked(landing.kpi_upload(), _target(args)))
        print(f"rows loaded: {batch.load_serving_table(landing.kpi_upload(), _target(args))}")
        return 0
    if args.job == "compact":
        for name, layer in (("bronze", layers.bronze), ("silver", layers.stream_silver)):
            print(f"{name}: {CompactedLayer(layer, f'{layers.merged}/{name}').compact(spark)} files merged")
        return 0
    paths = IngestPaths(layers.bronze, layers.stream_silver, f"{layers.checkpoints}/bronze", f"{layers.checkpoints}/silver")
    if args.brokers:
        records = kafka_topic_stream(spark, args.brokers, args.topic, max_offsets_per_trigger=args.max_offsets)
    else:
        records = record_file_stream(spark, args.topic_files)
    lifetime = dt.timedelta(days=args.key_lifetime) if args.key_lifetime else None
    bounded = not args.brokers
    run_ingest(records, paths, bounded, args.watermark, rocksdb_state=not args.heap_state, key_lifetime=lifetime)
    return 0


if __name__ == "__main__":
    sys.exit(main())
