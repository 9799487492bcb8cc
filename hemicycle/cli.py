"""Run the full pipeline, or a single stage, from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.ingest.collect import collect_all
from hemicycle.ingest.endpoints import ENDPOINTS, Scope
from hemicycle.ingest.service import LiveSource, RecordedSource, Source
from hemicycle.plans import runs
from hemicycle.plans.products import ProductSettings
from hemicycle.plans.resume import build_load_report, resume_star_load
from hemicycle.quality.consistency import count_orphan_references
from hemicycle.quality.profile import profile_entities
from hemicycle.reports.catalog import REPORTS, run_report, table_counts
from hemicycle.session import build_session
from hemicycle.silver.layer import Silver
from hemicycle.sources.warehouse import BRONZE, Warehouse

log = logging.getLogger(__name__)

Options = argparse.Namespace
Tables = dict[str, DataFrame]


def run(spark: SparkSession, options: Options) -> Tables:
    """Collect, load bronze, build silver and gold, and verify the stored tables."""
    warehouse = _build_warehouse(spark, options)
    source = _build_source(spark, options)
    return {
        "rows": runs.run_all(
            warehouse,
            source,
            options.landing,
            _build_scope(options),
            _build_settings(options),
            options.zone,
        )
    }


def collect(spark: SparkSession, options: Options) -> Tables:
    """Collect records from the API into the landing folder."""
    report = collect_all(
        spark, _build_source(spark, options), options.landing, _build_scope(options)
    )
    metrics = [
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failed"),
        F.sum("records").alias("records"),
    ]
    return {"collected": report.groupBy("endpoint").agg(*metrics).orderBy("endpoint")}


def bronze(spark: SparkSession, options: Options) -> Tables:
    """Load the landing folder into the bronze layer."""
    return {
        "bronze": runs.bronze_from_landing(
            _build_warehouse(spark, options), options.landing
        )
    }


def silver(spark: SparkSession, options: Options) -> Tables:
    """Build the silver layer from bronze."""
    return {
        "silver": runs.silver_from_bronze(
            _build_warehouse(spark, options), options.zone
        )
    }


def gold(spark: SparkSession, options: Options) -> Tables:
    """Build the star schema and the analytical tables from silver."""
    return {
        "gold": runs.gold_from_silver(
            _build_warehouse(spark, options), _build_settings(options)
        ).orderBy("tabela")
    }


def rebuild(spark: SparkSession, options: Options) -> Tables:
    """Optionally collect, then rebuild silver and gold directly from the landing files."""
    warehouse = _build_warehouse(spark, options)
    source = _build_source(spark, options)
    counts = runs.rebuild_gold(
        warehouse,
        options.landing,
        source,
        _build_scope(options),
        _build_settings(options),
        options.zone,
    )
    return {"gold": counts.orderBy("tabela")}


def resume(spark: SparkSession, options: Options) -> Tables:
    """Resume an interrupted load of the member dimension and fact tables from bronze."""
    warehouse = _build_warehouse(spark, options)
    resume_star_load(warehouse, partial(warehouse.read, BRONZE))
    return {"star": build_load_report(warehouse)}


def check(spark: SparkSession, options: Options) -> Tables:
    """Verify the stored layers, profile bronze, and check silver for orphaned foreign keys."""
    warehouse = _build_warehouse(spark, options)
    return {
        "rows": runs.verify(warehouse),
        "profile": profile_entities(partial(warehouse.read, BRONZE)),
        "orphans": count_orphan_references(Silver.stored(warehouse)),
    }


def report(spark: SparkSession, options: Options) -> Tables:
    """Print the eight reports over the stored gold layer."""
    warehouse = _build_warehouse(spark, options)
    ranked_reports = {
        name: run_report(warehouse, name).orderBy("posicao") for name in REPORTS
    }
    return {**ranked_reports, "table_counts": table_counts(warehouse)}


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema_prefix, options.format)


def _build_source(spark: SparkSession, options: Options) -> Source | None:
    if options.replay:
        return RecordedSource(spark.read.parquet(options.replay))
    if options.base_url:
        source = LiveSource(
            options.base_url,
            connections=options.connections,
            log_folder=options.request_log,
        )
        return replace(source, run_id=options.run_id or source.run_id)
    return None


def _build_scope(options: Options) -> Scope:
    endpoints = [
        endpoint
        for endpoint in ENDPOINTS
        if not options.endpoints or endpoint.name in options.endpoints
    ]
    return Scope(endpoints, options.years, options.max_pages, options.max_parents)


def _build_settings(options: Options) -> ProductSettings:
    return ProductSettings(as_of=options.as_of)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _add_warehouse(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse",
        required=True,
        help="folder of the bronze, silver and gold tables",
    )
    command.add_argument(
        "--schema-prefix",
        default="",
        help="put before the layers' names in the SQL catalog",
    )
    command.add_argument(
        "--format",
        default="parquet",
        help="format in which Spark writes tables (default: parquet)",
    )


def _add_landing(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="folder of the landed JSON Lines"
    )


def _add_zone(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--zone",
        default="UTC",
        help="time zone of source times without an offset (default: UTC)",
    )


def _add_clock(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=_instant,
        help="instant after which events are upcoming (default: now)",
    )


def _add_source(command: argparse.ArgumentParser, skippable: bool = False) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    if skippable:
        source_group.add_argument(
            "--skip-collection",
            action="store_true",
            help="use the landed files as they are",
        )
    source_group.add_argument("--base-url", help="address of the open-data service")
    source_group.add_argument(
        "--replay", help="Parquet request log to take the answers from instead"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=4,
        help="parallel requests to the service (default: 4)",
    )
    command.add_argument(
        "--run-id",
        help="earlier run whose endpoints to collect again (default: a new run)",
    )
    command.add_argument(
        "--request-log",
        help="Parquet table to which the service's answers are appended",
    )
    command.add_argument(
        "--years",
        type=int,
        nargs="+",
        help="years of expenses (default: all up to this one)",
    )
    command.add_argument(
        "--endpoints",
        nargs="+",
        choices=[endpoint.name for endpoint in ENDPOINTS],
        help="default: all",
    )
    command.add_argument("--max-pages", type=int, help="pages per list (default: all)")
    command.add_argument(
        "--max-parents", type=int, help="parents per child endpoint (default: all)"
    )


_COMMANDS: dict[Callable[[SparkSession, Options], Tables], list[Callable]] = {
    run: [_add_source, _add_landing, _add_warehouse, _add_zone, _add_clock],
    collect: [_add_source, _add_landing],
    bronze: [_add_landing, _add_warehouse],
    silver: [_add_warehouse, _add_zone],
    gold: [_add_warehouse, _add_clock],
    rebuild: [
        partial(_add_source, skippable=True),
        _add_landing,
        _add_warehouse,
        _add_zone,
        _add_clock,
    ],
    resume: [_add_warehouse],
    check: [_add_warehouse],
    report: [_add_warehouse],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hemicycle", description=__doc__)
    parser.add_argument(
        "--show", type=int, help="rows to print of each result (default: all)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, option_groups in _COMMANDS.items():
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for add_options in option_groups:
            add_options(command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its results and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hemicycle").setLevel(logging.INFO)
    try:
        with runs.stage(options.job.__name__):
            results = options.job(build_session(), options)
    except runs.StageFailed as exc:
        log.error("%s", exc)
        return 1
    for title, df in results.items():
        print(title)
        df.show(df.count() if options.show is None else options.show, truncate=60)
    return 0
