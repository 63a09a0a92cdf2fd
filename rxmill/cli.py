"""Command-line interface: one subcommand per job, plus ``query`` for the named queries."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxmill.functions.trend_model import TrendModel
from rxmill.jobs import (
    collect,
    combine,
    export,
    forecast,
    load,
    publish,
    refresh,
    stage,
)
from rxmill.operators import combining, dashboard, exploration
from rxmill.operators.discovery import FIRST_MONTH
from rxmill.operators.staging import Substances
from rxmill.plans import defaults, inputs
from rxmill.plans.catalog import get_named_queries
from rxmill.schemas import STAGED_SCHEMA, SUBSTANCE
from rxmill.session import build_session
from rxmill.sources import landing
from rxmill.sources.database import Database
from rxmill.sources.outputs import FORMATS, Output
from rxmill.sources.substances import ANTIDEPRESSANTS, read_substances
from rxmill.sources.tables import read_text_table, read_warehouse
from rxmill.sources.warehouse import Warehouse
from rxmill.streaming.file_loads import ingest_landing_dir
from rxmill.streaming.monthly_update import refresh_national_forecast

Arguments = argparse.Namespace

BREAKDOWNS = {"year": "year", "region": "region_name", "drug": SUBSTANCE}

CLI_OPTIONS = {
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "statement": {"help": "a Spark SQL query over the five warehouse tables"},
    "--data": {"required": True, "help": "folder of <table>.parquet tables"},
    "--landing": {
        "required": True,
        "help": "landing zone: raw files and the download log",
    },
    "--files": {
        "required": True,
        "help": "folder of CSV files, flat or with a folder per site",
    },
    "--combined": {"required": True, "help": "the combined extract"},
    "--staged": {"required": True, "help": "the staged rows"},
    "--warehouse": {"required": True, "help": "folder of the five warehouse tables"},
    "--out": {
        "required": True,
        "help": "where to write; an earlier output is replaced",
    },
    "--target": {
        "required": True,
        "help": "folder for the landing zone, outputs and warehouse",
    },
    "--dashboard": {"required": True, "help": "the output of the dashboard command"},
    "--year": {"type": int, "help": "one year instead of all"},
    "--region": {"help": "one region instead of all"},
    "--substance": {"help": "one drug instead of all"},
    "--by": {"choices": [*BREAKDOWNS, "month"], "help": "one row for each of these"},
    "--forecast": {"help": "a forecast output"},
    "--save": {"help": "write all rows here instead of showing the first ones"},
    "--substances": {
        "help": "text file or Parquet table of names (default: the antidepressants)"
    },
    "--format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "format of stage outputs",
    },
    "--start-month": {
        "default": FIRST_MONTH,
        "metavar": "YYYYMM",
        "help": "first month to fetch",
    },
    "--database": {"help": "the warehouse's name in Spark's catalog"},
    "--drug": {"required": True, "help": "subject of the single-drug reports"},
    "--regions": {
        "required": True,
        "nargs": "+",
        "help": "regions as the extract spells them",
    },
    "--base-year": {"type": int, "default": defaults.BASE_YEAR},
    "--target-year": {"type": int, "default": defaults.TARGET_YEAR},
    "--changepoint": {
        "type": date.fromisoformat,
        "default": TrendModel.changepoint,
        "metavar": "YYYY-MM-DD",
        "help": "the date at which the trend may bend",
    },
    "--per-drug": {"action": "store_true", "help": "one series per region and drug"},
    "--regional": {
        "action": "store_true",
        "help": "the forecast has one table per region",
    },
    "--replace": {
        "action": "store_true",
        "help": "let the new forecast replace stored months",
    },
    "--set": {"action": "append", "default": [], "metavar": "PARAMETER=VALUE"},
}


def run_collect(spark: SparkSession, args: Arguments) -> None:
    """Save the monthly files that are still missing, and log every attempt."""
    responses_df = read_text_table(spark, args.data, "portal_responses")
    collect.collect(
        responses_df, landing.LandingZone(spark, args.landing), args.start_month
    )


def run_audit(spark: SparkSession, args: Arguments) -> None:
    """Audit every CSV file in a folder."""
    _save_or_show(
        combining.audit_files(landing.read_landing_dir(spark, args.files)), args
    )


def run_combine(spark: SparkSession, args: Arguments) -> None:
    """Combine the valid CSV files in a folder into one extract."""
    report = combine.combine(
        landing.read_landing_dir(spark, args.files), Output(args.out, args.format)
    )
    report.problems.show(truncate=False)


def run_stage(spark: SparkSession, args: Arguments) -> None:
    """Clean the combined extract and aggregate it by month, region and substance."""
    combined_df = combine.read_combined(spark, Output(args.combined, args.format))
    stage.stage(
        combined_df, _load_substances(spark, args), Output(args.out, args.format)
    )


def run_explore(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the combined extract by month, region and substance without cleaning names."""
    combined_df = combine.read_combined(spark, Output(args.combined, args.format))
    _save_or_show(
        exploration.summary(
            exploration.prepare_study_lines(combined_df, _load_substances(spark, args))
        ),
        args,
    )


def run_export_exploration(spark: SparkSession, args: Arguments) -> None:
    """Write the 17 exploratory reports on the combined extract, each to its own folder."""
    combined_df = combine.read_combined(spark, Output(args.combined, args.format))
    config = export.Subjects(args.drug, args.regions, args.target_year, args.base_year)
    export.export_exploration(
        combined_df, _load_substances(spark, args), args.out, config, args.format
    )


def run_forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast and validate the national series from the staged rows."""
    staged_df = Output(args.staged, args.format).read(spark, STAGED_SCHEMA)
    forecast.forecast_national(
        staged_df, Output(args.out, args.format), TrendModel(args.changepoint)
    )


def run_forecast_regions(spark: SparkSession, args: Arguments) -> None:
    """Forecast each region in the warehouse, or each region and drug."""
    facts_df = inputs.load_dated_facts(spark, args.warehouse)
    output = Output(args.out, args.format)
    model = TrendModel(args.changepoint)
    if args.per_drug:
        report = forecast.forecast_series(
            facts_df, ["region_id", "drug_id"], output, model
        )
    else:
        report = forecast.forecast_tables(facts_df, ["region_id"], output, model)
    if report.series_too_short:
        report.too_short.show()


def run_load(spark: SparkSession, args: Arguments) -> None:
    """Load the staged rows, and the national forecast if there is one, into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    load.load(warehouse, Output(args.staged, args.format), _get_forecast_output(args))


def run_load_forecast(spark: SparkSession, args: Arguments) -> None:
    """Add a forecast run to the warehouse's forecast table."""
    load_fn = load.upsert_forecast if args.replace else load.load_forecast
    warehouse = Warehouse(spark, args.warehouse, args.database)
    load_fn(warehouse, _get_forecast_output(args), national=not args.regional)


def run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Collect, combine, stage, forecast and load, stopping at the first failure."""
    refresh.refresh(
        read_text_table(spark, args.data, "portal_responses"),
        _load_substances(spark, args),
        landing.LandingZone(spark, f"{args.target}/landing"),
        refresh.Handovers.under(args.target, args.format),
        Warehouse(spark, f"{args.target}/warehouse", args.database),
        args.start_month,
        args.replace,
    )


def run_follow_files(spark: SparkSession, args: Arguments) -> None:
    """Load the files that have landed since the last run into the warehouse."""
    substances = _load_substances(spark, args)
    ingest_landing_dir(spark, args.files, substances, args.warehouse, args.database)


def run_update(spark: SparkSession, args: Arguments) -> None:
    """Load newly landed files, refresh the national forecast, and publish if a database is set."""
    substances = _load_substances(spark, args)
    ingest_run = ingest_landing_dir(
        spark, args.files, substances, args.warehouse, args.database
    )
    refresh_national_forecast(ingest_run.warehouse, Database.configured(spark))


def run_publish(spark: SparkSession, args: Arguments) -> None:
    """Insert the warehouse rows that are missing from the configured database."""
    database = Database.configured(spark)
    if database is None:
        raise SystemExit("Set spark.rxmill.jdbc.url or RXMILL_JDBC_URL")
    publish.publish(read_warehouse(spark, args.warehouse), database)


def run_export(spark: SparkSession, args: Arguments) -> None:
    """Write the 22 standard reports, each to its own folder."""
    tables = read_warehouse(spark, args.warehouse)
    years = args.base_year, args.target_year
    export.export_reports(tables, args.out, args.drug, *years, args.format)


def run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Recompute the dashboard tables for every combination of year, region and drug."""
    tables = read_warehouse(spark, args.warehouse)
    export.refresh_dashboard(tables, args.out, args.base_year, args.target_year)


def run_cards(spark: SparkSession, args: Arguments) -> None:
    """Look up the dashboard measures for the selected year, region and drug."""
    tables = export.DashboardTables.read(spark, args.dashboard)
    selection = args.year, args.region, args.substance
    if args.by == "month":
        result_df = dashboard.build_monthly_chart(tables.trends, *selection)
    elif args.by:
        result_df = dashboard.get_slicer_breakdown(
            tables.cards, BREAKDOWNS[args.by], *selection
        )
    else:
        result_df = dashboard.filter_cards(tables.cards, *selection)
    _save_or_show(result_df, args)


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data folder or a warehouse."""
    query = get_named_queries()[args.name]
    parameters = dict(_parse_parameter(query, assignment) for assignment in args.set)
    _save_or_show(query(spark, args.data, **parameters), args)


def run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run an ad hoc SQL query against the warehouse tables."""
    for name, df in read_warehouse(spark, args.warehouse).items():
        df.createOrReplaceTempView(name)
    _save_or_show(spark.sql(args.statement), args)


COMMANDS = {
    "collect": (run_collect, "--data --landing --start-month"),
    "audit": (run_audit, "--files --save --format"),
    "combine": (run_combine, "--files --out --format"),
    "stage": (run_stage, "--combined --out --substances --format"),
    "explore": (run_explore, "--combined --substances --save --format"),
    "export-exploration": (
        run_export_exploration,
        "--combined --out --substances --drug --regions --base-year --target-year --format",
    ),
    "forecast": (run_forecast, "--staged --out --changepoint --format"),
    "forecast-regions": (
        run_forecast_regions,
        "--warehouse --out --per-drug --changepoint --format",
    ),
    "load": (run_load, "--staged --warehouse --forecast --database --format"),
    "load-forecast": (
        run_load_forecast,
        "--forecast --warehouse --regional --replace --database --format",
    ),
    "refresh": (
        run_refresh,
        "--data --target --substances --start-month --replace --database --format",
    ),
    "follow-files": (run_follow_files, "--files --warehouse --substances --database"),
    "update": (run_update, "--files --warehouse --substances --database"),
    "publish": (run_publish, "--warehouse"),
    "export": (
        run_export,
        "--warehouse --out --drug --base-year --target-year --format",
    ),
    "dashboard": (run_dashboard, "--warehouse --out --base-year --target-year"),
    "cards": (
        run_cards,
        "--dashboard --year --region --substance --by --save --format",
    ),
    "query": (run_query, "name --data --set --save --format"),
    "sql": (run_sql, "statement --warehouse --save --format"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The process exits with an error if the job fails."""
    parser = argparse.ArgumentParser(
        prog="rxmill", description="Monthly prescribing data on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **CLI_OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rxmill").setLevel(logging.INFO)
    COMMANDS[args.command][0](build_session(), args)


def _load_substances(spark: SparkSession, args: Arguments) -> Substances:
    return (
        read_substances(spark, args.substances) if args.substances else ANTIDEPRESSANTS
    )


def _get_forecast_output(args: Arguments) -> Output | None:
    return Output(args.forecast, args.format) if args.forecast else None


def _parse_parameter(
    query: Callable[..., DataFrame], assignment: str
) -> tuple[str, object]:
    """Parse ``NAME=VALUE``; non-string parameters take literals like ``5`` or ``[2021, 2022]``."""
    name, _, raw_value = assignment.partition("=")
    query_params = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in query_params:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it takes {list(query_params)}"
        )
    is_string = isinstance(query_params[name].default, str | None)
    return name, raw_value if is_string else ast.literal_eval(raw_value)


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        Output(args.save, args.format).write(df)
    else:
        df.show(truncate=False)
