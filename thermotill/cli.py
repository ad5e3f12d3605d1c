"""Command-line interface. Run `python -m thermotill`, or pass `__main__.py` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.catalog import discover_entry_points
from thermotill.fields import FEED_LAYOUTS
from thermotill.incremental.warehouse import merge_load, merge_report
from thermotill.ingest.folder import LandingFolder
from thermotill.plans import build
from thermotill.session import build_session
from thermotill.sources.csv_feeds import read_csv
from thermotill.sources.snapshot import Snapshot
from thermotill.storage.warehouse import Warehouse
from thermotill.weather.cycle import WeatherCycle
from thermotill.weather.extraction import WeatherExtraction, warehouse_snapshot
from thermotill.weather.quota import DAILY_CALL_LIMIT, Quota
from thermotill.weather.service import WeatherService, load_recorded_service

FOLDER_REPORTS = {
    "lines": LandingFolder.lines,
    "drift": LandingFolder.drift_report,
    "conformance": LandingFolder.conformance,
    "positions": LandingFolder.positional_audit,
    "faults": LandingFolder.faults,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_entry_points().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = options.action(build_session(options.master), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    snapshot = warehouse_snapshot(warehouse)
    if options.snapshot and not snapshot.exists():
        snapshot.save(Snapshot(spark, options.snapshot).load())
    cities_df = _read_table(spark, options.cities)
    cities_df = cities_df.selectExpr("city", "double(latitude)", "double(longitude)")
    if options.recorded:
        service, run_dates = load_recorded_service(spark, options.recorded)
        weather_source = WeatherExtraction(cities_df, service, snapshot)
    else:
        service = WeatherService(
            first_day=options.first_day,
            last_day=options.last_day,
            time_zone=options.time_zone,
        )
        weather_source = WeatherCycle(
            cities_df, service, Quota.shared(spark, options.daily_calls), snapshot
        )
        run_dates = [datetime.now(UTC).date()]
    csv_paths = {"history": options.history, "recent": options.recent}
    return build.refresh(warehouse, csv_paths, weather_source, run_dates)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    pre_merge_tables = {name: warehouse.read(name) for name in build.SALES_BEHIND}
    added = merge_load(warehouse, read_csv(spark, options.load), options.feed)
    return merge_report(warehouse, pre_merge_tables, added)


def _build_from_landing(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    aliases_df = _read_table(spark, options.aliases)
    aliases_df = aliases_df.selectExpr("source_name", "field_name", "int(priority)")
    landing_folder = LandingFolder(spark, options.folder, aliases_df)
    if options.job in FOLDER_REPORTS:
        return FOLDER_REPORTS[options.job](landing_folder)
    if not (options.warehouse and options.snapshot):
        raise SystemExit("a build needs --warehouse and --snapshot")
    raw_weather_df = Snapshot(spark, options.snapshot).load()
    return landing_folder.build(Warehouse(spark, options.warehouse), raw_weather_df)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_entry_points()[options.name]
    if not options.warehouse:
        return job(spark, options.folder)
    if "warehouse_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} stores no tables; use --output to keep its result"
        )
    return job(spark, options.folder, warehouse_dir=options.warehouse)


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, options.warehouse).row_counts(options.layer)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    extra_tables = {name: _read_table(spark, path) for name, path in options.frame}
    return Warehouse(spark, options.warehouse).sql(options.statement, extra_tables)


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = F.lit(Warehouse(spark, options.warehouse).superseded()).cast(
        "array<string>"
    )
    return spark.range(1).select(F.explode(folders).alias("folder"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thermotill", description="Sales and weather on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and reports")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        subparser.set_defaults(action=handler)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "rebuild a warehouse from CSV files and the weather"
    )
    refresh.add_argument("warehouse")
    refresh.add_argument(
        "--history", required=True, help="CSV file or folder of the older tills"
    )
    refresh.add_argument(
        "--recent", required=True, help="CSV file or folder of the newer tills"
    )
    refresh.add_argument(
        "--cities", required=True, help="CSV or Parquet: city,latitude,longitude"
    )
    refresh.add_argument(
        "--snapshot", help="JSON weather for a new warehouse to fall back on"
    )
    refresh.add_argument(
        "--recorded", help="replay this source folder's responses, offline"
    )
    refresh.add_argument(
        "--first-day", type=date.fromisoformat, default=WeatherService.first_day
    )
    refresh.add_argument(
        "--last-day", type=date.fromisoformat, default=WeatherService.last_day
    )
    refresh.add_argument("--time-zone", default=WeatherService.time_zone)
    refresh.add_argument(
        "--daily-calls", type=int, default=DAILY_CALL_LIMIT, help="the service's quota"
    )

    merge = add_command(
        "merge", _merge, "merge a load of sales into staging and all three marts"
    )
    merge.add_argument("warehouse")
    merge.add_argument("load", help="CSV file or folder")
    merge.add_argument("--feed", choices=FEED_LAYOUTS, default="recent")

    landing = add_command(
        "landing",
        _build_from_landing,
        "check a folder of store exports, or build from it",
    )
    landing.add_argument("job", choices=[*FOLDER_REPORTS, "build"])
    landing.add_argument(
        "folder", help="CSV files, with a subfolder per delivery if re-sent"
    )
    landing.add_argument(
        "--aliases",
        required=True,
        help="CSV or Parquet: source_name,field_name,priority",
    )
    landing.add_argument("--warehouse", help="where a build stores its tables")
    landing.add_argument("--snapshot", help="JSON weather for a build")

    run = add_command("run", _run_job, "run a job or report")
    run.add_argument(
        "name", choices=discover_entry_points(), metavar="name", help="see `list`"
    )
    run.add_argument("folder", help="a folder of source tables, or a built warehouse")
    run.add_argument("--warehouse", help="where a job keeps the tables that it stores")

    tables = add_command(
        "tables", _list_tables, "count the rows of a warehouse's tables"
    )
    tables.add_argument("warehouse")
    tables.add_argument("--layer", help="only this layer, such as raw, staging or mart")

    sql = add_command(
        "sql", _run_sql, "run SQL on a warehouse's tables, such as mart.store_daily"
    )
    sql.add_argument("warehouse")
    sql.add_argument("statement")
    sql.add_argument(
        "--frame",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="a CSV or Parquet table of your own, which the statement can read by this name",
    )

    superseded = add_command(
        "superseded", _list_superseded, "list the folders that nothing uses any more"
    )
    superseded.add_argument("warehouse")
    return parser
