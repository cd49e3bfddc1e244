"""The command line: one subcommand per job, for a scheduler to call."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.forecasting import model
from vitrine.forecasting.series import REVENUE_DIVISOR
from vitrine.jobs import competitors, extract, forecasts, refresh
from vitrine.plans.listing import discover_queries
from vitrine.session import LARGE_STATE_SETTINGS, build_session
from vitrine.shop.recovery import BLOCK_SIZE
from vitrine.sources.database import Database
from vitrine.sources.pages import read_page_folders
from vitrine.sources.raw import (
    JsonLanding,
    PagedListingSource,
    ParquetTables,
    RawSource,
)
from vitrine.sources.staging import Staging
from vitrine.sources.warehouse import FORECAST_TABLE, NAMESPACE, SALES_TABLE, Warehouse
from vitrine.streaming.setups import CATEGORY_LEADERS, STREAMS, StreamPlaces

MAX_DISPLAY_ROWS = 50


def _create_source(spark: SparkSession, args: argparse.Namespace) -> RawSource:
    return (JsonLanding if args.format == "json" else ParquetTables)(spark, args.raw)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace, args.catalog_names)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _show_forecast(forecast: DataFrame, horizon: int) -> None:
    forecast.filter(forecast.receita_liquida.isNull()).drop("receita_liquida").orderBy(
        "data"
    ).show(horizon)


def run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, archive and reconcile the documents of all listed orders."""
    extract.extract_orders(
        _create_source(spark, args), args.work, args.block_size, args.strict
    )


def run_transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the customer and product dimensions and the sales fact."""
    refresh.transform(_create_source(spark, args), Staging(spark, args.staging))


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the shop's warehouse tables with the staged ones."""
    refresh.load(Staging(spark, args.staging), _warehouse(spark, args))


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run extract, transform and load."""
    warehouse = _warehouse(spark, args)
    source = (
        PagedListingSource(_create_source(spark, args))
        if args.paged_listings
        else _create_source(spark, args)
    )
    refresh.refresh(
        source,
        args.work,
        warehouse,
        args.run_id,
        args.block_size if args.archive else None,
    )
    refresh.compute_control_totals(warehouse).show()


def run_refresh_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the shop's tables from folders of raw listing pages and order block files."""
    warehouse = _warehouse(spark, args)
    staging = refresh.stage_pages(read_page_folders(spark, args.pages), args.work)
    if args.preview:
        _write_or_show(refresh.diff_staging(staging, warehouse), args.output)
    else:
        refresh.load(staging, warehouse)
        _write_or_show(refresh.compute_control_totals(warehouse), args.output)


def run_competitors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load both competitor facts from folders of CSV exports."""
    warehouse = _warehouse(spark, args)
    if args.uniform:
        competitors.load_uniform_files(
            args.listings, args.marketplace, warehouse, args.strict
        )
    else:
        competitors.load_export_folders(
            args.listings, args.marketplace, args.work, warehouse, args.strict
        ).show()


def run_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the competitor price fact from one CSV file of any size."""
    competitors.load_price_file(args.file, _warehouse(spark, args), args.strict)


def run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast monthly revenue from the sales fact and append it to the forecast table."""
    warehouse = _warehouse(spark, args)
    options = {
        name: getattr(args, name)
        for name in (*_FORECAST_OPTIONS, "once_per_order", "run_id")
    }
    _show_forecast(
        forecasts.forecast_revenue(warehouse.read(SALES_TABLE), warehouse, **options),
        args.horizon,
    )


def run_forecast_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast monthly revenue within the database named by the spark.vitrine.jdbc.* settings."""
    options = {
        name: getattr(args, name)
        for name in ("sales_table", "forecast_table", *_FORECAST_OPTIONS)
    }
    _show_forecast(
        forecasts.forecast_in_database(Database.from_settings(spark), **options),
        args.horizon,
    )


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy warehouse tables to the database named by the spark.vitrine.jdbc.* settings."""
    warehouse = _warehouse(spark, args)
    database = Database.from_settings(spark)
    write = database.append if args.append else database.replace
    for table in args.tables:
        write(warehouse.catalog_names.get(table, table), warehouse.read(table))


def run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the warehouse. In the statement, {name} is a table and :name a parameter."""
    _write_or_show(
        _warehouse(spark, args).query(args.statement, args.parameters), args.output
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from Parquet files arriving in <inbox>/<raw table>."""
    setup = STREAMS[args.name]
    if setup is CATEGORY_LEADERS and not args.raw:
        raise SystemExit(f"{args.name} needs --raw to look up product categories")
    job = setup.on_inboxes(
        args.inbox,
        StreamPlaces(args.work, _warehouse(spark, args), _create_source(spark, args)),
    )
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        _write_or_show(job.read(), args.output)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of raw Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.raw), args.output)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


_WAREHOUSE_OPTIONS = ("warehouse", "namespace", "catalog-names")
_FORECAST_OPTIONS = ("divisor", "horizon", "anchor")
_SHARED_OPTIONS = {
    "raw": {"required": True, "help": "folder of the raw tables"},
    "format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "format of the raw tables",
    },
    "work": {
        "required": True,
        "help": "folder for the job's own datasets, such as its quarantine",
    },
    "staging": {"required": True, "help": "folder of the staged tables"},
    "warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "namespace": {
        "default": NAMESPACE,
        "help": "catalog namespace of the warehouse tables",
    },
    "catalog-names": {
        "type": json.loads,
        "help": "JSON object that gives tables other names in the catalog",
    },
    "block-size": {
        "type": int,
        "default": BLOCK_SIZE,
        "help": "listed orders per folder of the archive",
    },
    "divisor": {
        "type": float,
        "default": REVENUE_DIVISOR,
        "help": "unit of the forecast, in reais",
    },
    "horizon": {"type": int, "default": model.HORIZON, "help": "months to forecast"},
    "anchor": {
        "choices": [model.MONTH_START, model.MONTH_END],
        "default": model.MONTH_START,
    },
    "strict": {"action": "store_true", "help": "fail on malformed input"},
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are printed"
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *shared: str, **details) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        subparser = commands.add_parser(
            name,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
            **details,
        )
        subparser.set_defaults(run=run)
        for option in shared:
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        return subparser

    command(run_extract, "raw", "format", "work", "block-size", "strict")
    command(run_transform, "raw", "format", "staging")
    command(run_load, "staging", *_WAREHOUSE_OPTIONS)

    nightly = command(
        run_refresh, "raw", "format", "work", *_WAREHOUSE_OPTIONS, "block-size"
    )
    nightly.add_argument(
        "--run-id",
        default="",
        help="lets a repeated run skip to the load if it was staged",
    )
    nightly.add_argument(
        "--archive", action="store_true", help="also archive the raw documents as JSON"
    )
    nightly.add_argument(
        "--paged-listings",
        action="store_true",
        help="take customers, products and prices from the API pages",
    )

    paged = command(run_refresh_pages, "work", *_WAREHOUSE_OPTIONS, "output")
    paged.add_argument(
        "--pages",
        required=True,
        help="folder with one subfolder of JSON files per endpoint",
    )
    paged.add_argument(
        "--preview",
        action="store_true",
        help="only stage, and report what a load would change",
    )

    exports = command(run_competitors, "work", *_WAREHOUSE_OPTIONS, "strict")
    exports.add_argument(
        "--listings", required=True, help="folder of price listing exports"
    )
    exports.add_argument(
        "--marketplace", required=True, help="folder of marketplace order exports"
    )
    exports.add_argument(
        "--uniform",
        action="store_true",
        help="each feed has one header, so none is screened",
    )

    command(run_prices, *_WAREHOUSE_OPTIONS, "strict").add_argument(
        "file", help="the competitor's price export"
    )

    forecast = command(run_forecast, *_WAREHOUSE_OPTIONS, *_FORECAST_OPTIONS)
    forecast.add_argument(
        "--once-per-order",
        action="store_true",
        help="count an order once, not per fact row",
    )
    forecast.add_argument(
        "--run-id", type=int, help="number that tells this run's rows from earlier ones"
    )

    in_database = command(run_forecast_database, *_FORECAST_OPTIONS)
    in_database.add_argument("--sales-table", default=SALES_TABLE)
    in_database.add_argument("--forecast-table", default=FORECAST_TABLE)

    publish = command(run_publish, *_WAREHOUSE_OPTIONS)
    publish.add_argument("tables", nargs="+")
    publish.add_argument(
        "--append", action="store_true", help="append instead of replacing"
    )

    sql = command(run_sql, *_WAREHOUSE_OPTIONS, "output")
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="JSON object of parameter values",
    )

    stream = command(run_stream, "format", "work", *_WAREHOUSE_OPTIONS, "output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the input arrives"
    )
    stream.add_argument(
        "--raw", help="folder of the raw tables, for streams that look up products"
    )
    stream.add_argument(
        "--every",
        help="polling interval such as '1 minute'; without it, stop once caught up",
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name:35}{_get_docstring_summary(query)}" for name, query in queries.items()
    )
    query = command(
        run_query,
        "raw",
        "output",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    args.run(build_session(settings=LARGE_STATE_SETTINGS), args)
