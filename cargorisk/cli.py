"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cargorisk.ingest.master_files import SeedFolder
from cargorisk.plans.assessments import assess_new_days, repair_recorded_days
from cargorisk.plans.backfill import backfill
from cargorisk.plans.compaction import TARGET_FILE_BYTES, compact
from cargorisk.plans.constrained import load_constrained
from cargorisk.plans.daily import run_daily_load
from cargorisk.plans.database import load_database
from cargorisk.plans.extract import refresh_extract
from cargorisk.plans.forecasts import load_forecast_files
from cargorisk.plans.master_data import load_master_data, merge_location_files
from cargorisk.policy import LEVELS
from cargorisk.quality.audit import audit_failures
from cargorisk.quality.deliveries import QualityError
from cargorisk.quality.reconciliation import reconcile
from cargorisk.reports import browse
from cargorisk.reports.filters import filter_date_range, sort_by_date
from cargorisk.reports.pages import CargoPage, ExecutivePage, WarehousePage
from cargorisk.reports.publish import publish, publish_in_database
from cargorisk.reports.views import DETAIL_COLUMNS, VIEW_NAMES, StoredViews
from cargorisk.schema import (
    CSV_FILES,
    DAILY_FORECASTS,
    FORECAST_PAYLOADS,
    RISK_ASSESSMENTS,
    STORE_TABLES,
    WAREHOUSE_FEED,
)
from cargorisk.session import build_session
from cargorisk.sources.database import Constraints, Database
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.store import Store
from cargorisk.streaming import loads, monitors, risk
from cargorisk.streaming.runner import LandingStream

log = logging.getLogger("cargorisk")

# Streaming job name -> (job function, source table).
STREAM_JOBS = {
    "load": (loads.load_payloads, FORECAST_PAYLOADS),
    "warehouses": (loads.merge_warehouse_lines, WAREHOUSE_FEED),
    "alerts": (risk.raise_alerts, FORECAST_PAYLOADS),
    "outlook": (risk.update_outlook, FORECAST_PAYLOADS),
    "quality": (monitors.count_outcomes, FORECAST_PAYLOADS),
    "outages": (monitors.track_outages, FORECAST_PAYLOADS),
}

# Report pages and the filters each one supports.
_PAGE_FILTERS = ("start", "end", "levels", "names", "regulators")
_PAGES = {
    "executive": (ExecutivePage, ("start", "end", "levels")),
    "warehouse": (WarehousePage, ("names", "levels")),
    "cargo": (CargoPage, ("names", "regulators", "levels")),
}

_QUERY_PACKAGES = ("ingest", "quality", "plans", "reports", "analytics", "streaming")

_LIST_ARG_OPTIONS = {"nargs": "*", "default": ()}
_OPTIONS = {
    "--store": {"required": True, "help": "root folder of the store"},
    "--input": {
        "required": True,
        "help": "folder with one file or subfolder per input table",
    },
    "--output": {
        "help": "new folder to write the result to, instead of showing its first rows"
    },
    "--strict": {"action": "store_true", "help": "stop if anything is refused"},
    "--seed-delivery": {
        "type": int,
        "help": "delivery id for master data in plain CSV files",
    },
    "--start": {"type": dt.date.fromisoformat, "help": "first date, as YYYY-MM-DD"},
    "--end": {"type": dt.date.fromisoformat, "help": "last date, as YYYY-MM-DD"},
    "--levels": {**_LIST_ARG_OPTIONS, "choices": LEVELS},
    "--locations": {**_LIST_ARG_OPTIONS, "type": int, "help": "location ids"},
    "--names": {
        **_LIST_ARG_OPTIONS,
        "help": "warehouse or cargo names, for their page",
    },
    "--regulators": {**_LIST_ARG_OPTIONS, "help": "for the cargo page"},
    "--database": {"required": True, "help": "catalog database to hold the views"},
    "--landing": {"required": True, "help": "folder in which the files land"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which this job records its progress",
    },
    "--format": {"choices": ("parquet", "json"), "default": "parquet"},
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--batch-files": {"type": int, "help": "the most files to take in one batch"},
    "--parameters": {
        **_LIST_ARG_OPTIONS,
        "metavar": "NAME=VALUE",
        "help": "values for :NAME markers",
    },
    "--no-references": {
        "action": "store_true",
        "help": "accept rows that refer to nothing",
    },
    "--constraints": {
        "choices": [level.name.lower() for level in Constraints],
        "default": "values",
        "help": "what new tables declare",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the file size to aim at",
    },
    "--where": {
        **_LIST_ARG_OPTIONS,
        "metavar": "CONDITION",
        "help": "SQL conditions on the detail's columns",
    },
    "--sort-by": {"default": "risk_score", "help": "column to sort by, greatest first"},
    "--ascending": {"action": "store_true", "help": "sort least first"},
    "--page": {"type": int, "default": 1, "help": "page number, from 1"},
    "job": {"choices": STREAM_JOBS},
    "page": {"choices": _PAGES},
    "view": {"choices": VIEW_NAMES},
    "statement": {"help": "SQL over the seven tables and the four vw_* views"},
    "name": {"help": "one of the queries listed in the README"},
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, data_dir)`` query functions, keyed by name."""
    modules = (
        importlib.import_module(f"cargorisk.{name}.queries") for name in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (QualityError, FileNotFoundError, FileExistsError, ValueError) as error:
        log.critical("%s failed: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def _init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from whichever of the seven tables exist in the input folder."""
    inputs = Dataset(spark, args.input)
    store = Store(spark, args.store)
    store.import_tables(inputs, *filter(inputs.has, STORE_TABLES))
    store.create_missing()


def _load_constrained(spark: SparkSession, args: Namespace) -> None:
    """Load the seven tables and their feeds, rejecting rows that violate a constraint."""
    inputs = Dataset(spark, args.input)
    store = Store(spark, args.store)
    _write_or_show(
        load_constrained(inputs, store, not args.no_references, args.strict),
        args.output,
    )


def _daily_load(spark: SparkSession, args: Namespace) -> None:
    """Validate and load the daily payloads and master data, then score the new days."""
    summary = run_daily_load(
        _open_input_dataset(spark, args), Store(spark, args.store), args.strict
    )
    if not summary.payloads_accepted:
        raise QualityError(["no payload was accepted"])


def _load_master_data(spark: SparkSession, args: Namespace) -> None:
    """Validate and merge master data deliveries only."""
    load_master_data(
        Store(spark, args.store), _open_input_dataset(spark, args), args.strict
    )


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Load the ad hoc location and forecast CSV files saved by sites."""
    store = Store(spark, args.store)
    files_df = Dataset(spark, args.input).read(CSV_FILES)
    merge_location_files(store, files_df)
    load_forecast_files(store, files_df)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill archived payloads as one run per landing day and output the run ledger."""
    payloads_df = Dataset(spark, args.input).read(FORECAST_PAYLOADS)
    _write_or_show(backfill(Store(spark, args.store), payloads_df), args.output)


def _assess(spark: SparkSession, args: Namespace) -> None:
    """Score stored forecast days with no assessments yet, for the stored warehouse-cargo pairs."""
    store = Store(spark, args.store)
    dates = store.dates(DAILY_FORECASTS, args.start, args.end)
    assess_new_days(store, store.read(DAILY_FORECASTS, dates), dates)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Insert the assessments that earlier runs failed to write."""
    store = Store(spark, args.store)
    dates = store.dates(DAILY_FORECASTS, args.start, args.end)
    _write_or_show(repair_recorded_days(store, dates), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the forecast and assessment tables."""
    for table in (DAILY_FORECASTS, RISK_ASSESSMENTS):
        compact(Store(spark, args.store), table, args.file_bytes)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """List differences between stored assessments and those recomputed from current master data."""
    _write_or_show(reconcile(Store(spark, args.store)), args.output)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check the store's keys, foreign keys and value constraints."""
    if failures := audit_failures(Store(spark, args.store), *STORE_TABLES):
        raise QualityError(failures)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing folder."""
    job, table = STREAM_JOBS[args.job]
    stream = LandingStream(
        spark, table, args.landing, args.checkpoint, args.format, args.batch_files
    )
    stream.start(partial(job, Store(spark, args.store)), args.every).awaitTermination()


def _refresh_extract(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored warehouse summary extract."""
    refresh_extract(Store(spark, args.store))


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Replicate the store and its views to the database configured by spark.cargorisk.jdbc.*."""
    database = Database.from_session(spark)
    constraints = Constraints[args.constraints.upper()]
    load_database(Store(spark, args.store), database, constraints, args.start, args.end)
    publish_in_database(database)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the four reporting views in the catalog."""
    publish(Store(spark, args.store), args.database)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Build a report page from the stored assessments, one table per panel."""
    page_cls, supported = _PAGES[args.page]
    filters = {
        name: getattr(args, name) for name in _PAGE_FILTERS if getattr(args, name)
    }
    if unsupported := [f"--{name}" for name in filters if name not in supported]:
        raise ValueError(f"The {args.page} page has no filter {', '.join(unsupported)}")
    page = page_cls(StoredViews(Store(spark, args.store), args.locations), **filters)
    for name, panel_df in page.panels().items():
        log.info("Panel %s", name)
        _write_or_show(panel_df, args.output and f"{args.output}/{name}")


def _choices(spark: SparkSession, args: Namespace) -> None:
    """List the available values for each report filter."""
    choices_df = browse.filter_choices(
        StoredViews(Store(spark, args.store), args.locations)
    )
    _write_or_show(choices_df.orderBy("dimension", "position"), args.output)


def _detail(spark: SparkSession, args: Namespace) -> None:
    """Output one page of the stored assessments, filtered and sorted."""
    views = StoredViews(Store(spark, args.store), args.locations)
    page_df = browse.detail_page(
        views, args.where, args.sort_by, not args.ascending, args.page
    )
    _write_or_show(
        page_df.select("position", "total_rows", "risk_id", *DETAIL_COLUMNS),
        args.output,
    )


def _view(spark: SparkSession, args: Namespace) -> None:
    """Read one of the reporting views in date order."""
    view_df = getattr(StoredViews(Store(spark, args.store)), args.view)
    _write_or_show(
        sort_by_date(filter_date_range(view_df, args.start, args.end)), args.output
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on a store."""
    store = Store(spark, args.store)
    publish(store)
    for table in STORE_TABLES:
        store.read(table).createOrReplaceTempView(table.name)
    parameters = dict(pair.split("=", 1) for pair in args.parameters)
    _write_or_show(spark.sql(args.statement, parameters), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables without modifying the folder."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"Unknown query {args.name}; choose from {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[args.name](spark, args.input), args.output)


_COMMANDS = {
    "init": (_init, "--input --store"),
    "load-constrained": (
        _load_constrained,
        "--input --store --strict --no-references --output",
    ),
    "daily-load": (_daily_load, "--input --store --strict --seed-delivery"),
    "load-master-data": (_load_master_data, "--input --store --strict --seed-delivery"),
    "load-files": (_load_files, "--input --store"),
    "backfill": (_backfill, "--input --store --output"),
    "assess": (_assess, "--store --start --end"),
    "repair": (_repair, "--store --start --end --output"),
    "compact": (_compact, "--store --file-bytes"),
    "reconcile": (_reconcile, "--store --output"),
    "audit": (_audit, "--store"),
    "stream": (
        _stream,
        "job --store --landing --checkpoint --format --every --batch-files",
    ),
    "refresh-extract": (_refresh_extract, "--store"),
    "load-database": (_load_database, "--store --start --end --constraints"),
    "publish": (_publish, "--store --database"),
    "report": (
        _report,
        "page --store --output --start --end --levels --locations --names --regulators",
    ),
    "choices": (_choices, "--store --output --locations"),
    "detail": (
        _detail,
        "--store --output --locations --where --sort-by --ascending --page",
    ),
    "view": (_view, "view --store --output --start --end"),
    "sql": (_sql, "statement --store --output --parameters"),
    "query": (_query, "name --input --output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cargorisk", description="Weather risk for goods in storage."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _open_input_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    if args.seed_delivery is None:
        return Dataset(spark, args.input)
    return SeedFolder(spark, args.input, args.seed_delivery)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
