"""The command line: one subcommand per job. Each prints its result, or saves it with ``--output``."""

from __future__ import annotations

import logging
import pkgutil
import sys
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salesmart import model, plans
from salesmart.operators.filters import SLICER_COLUMNS, Selection
from salesmart.operators.measures import KPIS
from salesmart.operators.reconcile import Figure
from salesmart.plans.analysis.calendars import publish_date_dimension
from salesmart.plans.analysis.estimates import publish_reach_sketches, publish_sample
from salesmart.plans.dashboard.cube import publish_cube
from salesmart.plans.dashboard.pages import PAGES
from salesmart.plans.dashboard.single import CHARTS, chart
from salesmart.plans.dashboard.slicers import sidebar
from salesmart.plans.incremental.catch_up import catch_up
from salesmart.plans.incremental.compaction import TARGET_FILE_BYTES, compact_fact
from salesmart.plans.incremental.fact import backfill_range, refresh_fact
from salesmart.plans.incremental.history import publish_history
from salesmart.plans.incremental.merge import OrderCopy, ProductDimCopy
from salesmart.plans.incremental.summaries import MonthlySummary
from salesmart.plans.learning.segments import publish_segments
from salesmart.plans.migration.archive import add_archive_to_fact, load_archive
from salesmart.plans.migration.extract import extract
from salesmart.plans.migration.load import load
from salesmart.plans.migration.publish import publish
from salesmart.plans.migration.refresh import ReconciliationError, Refresh
from salesmart.plans.quality.preflight import preflight
from salesmart.plans.quality.profile import profile_columns, profile_tables
from salesmart.plans.quality.validated_load import load_validated
from salesmart.plans.quality.verify import (
    PUBLISHED_FIGURES,
    PUBLISHED_WINDOW,
    verify_kpis,
)
from salesmart.session import build_session
from salesmart.sources.jdbc import JdbcSource
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.tables import ParquetSource, SourceError
from salesmart.sources.warehouse import Warehouse, base_tables
from salesmart.streaming import alerts, late_lines, lines, live, orders
from salesmart.streaming.job import BATCH_BYTES

log = logging.getLogger(__name__)

TABLE_BUILDERS = {
    "validated-fact": load_validated,
    "archive": load_archive,
    "archive-into-fact": add_archive_to_fact,
    "calendars": publish_date_dimension,
    "slicer-cube": publish_cube,
    "reach-sketches": publish_reach_sketches,
    "sample": publish_sample,
    "product-history": publish_history,
    "customer-segments": publish_segments,
}

MERGE_TARGETS = {
    "orders": OrderCopy,
    "product-dim": ProductDimCopy,
    "monthly-summary": MonthlySummary,
}

STREAM_JOBS = {
    "fact-append": lines.FactAppend,
    "late-order-lines": late_lines.LateOrderLines,
    "staging-ingest": lines.StagingIngest,
    "category-performance": lines.CategoryPerformance,
    "order-state": orders.OrderState,
    "hourly-intake": orders.HourlyIntake,
    "shipping-alerts": alerts.ShippingAlerts,
    "kpis": live.LiveKpis,
    "stock": live.LiveStock,
}


class _MissingSource(dict):
    def __missing__(self, name: str) -> DataFrame:
        raise SourceError(f"this job looks up {name}; name its folder with --source")


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` function of the batch jobs and reports, by name."""
    runs = {}
    for found in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        members = vars(import_module(found.name))
        runs.update(
            {
                name.removeprefix("run_"): run
                for name, run in members.items()
                if name.startswith("run_")
            }
        )
    return dict(sorted(runs.items()))


def _folder(spark: SparkSession, args: Namespace) -> ParquetSource:
    return ParquetSource(spark, args.source, strict=True)


def _open_source(spark: SparkSession, args: Namespace) -> ParquetSource | JdbcSource:
    if not args.source.startswith("jdbc:"):
        return _folder(spark, args)
    entries = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(
        entry.split("=", 1)
        for entry in entries
        if "=" in entry and not entry.startswith("#")
    )
    return JdbcSource(spark, args.source, properties, args.connections)


def _discover_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    if tables := _open_source(spark, args).base_tables():
        return tables
    raise SourceError("the source holds no table")


def _selection_from_args(args: Namespace) -> Selection:
    return Selection.from_choices(
        **{name: getattr(args, name) for name in [*SLICER_COLUMNS, "start", "end"]}
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made reports or jobs that `list` shows."""
    return discover_jobs()[args.name](spark, args.source)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the source's tables and columns with their types, rows and nulls."""
    return profile_columns(_discover_tables(spark, args))


def _preflight(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the source's tables with the declared schemas; fail if a migration would lose anything."""
    report = materialize(preflight(spark, _discover_tables(spark, args)), "preflight")
    if blocking := report.filter("blocking").collect():
        raise SourceError(
            "; ".join(
                f"{row.table_name}.{row.column_name}: {row.status}" for row in blocking
            )
        )
    return report


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the fact and both dimensions as CSV."""
    return extract(_open_source(spark, args), Staging(spark, args.staging))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staged CSV into the warehouse and publish the views."""
    return load(Staging(spark, args.staging), _open_warehouse(spark, args))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract, load, publish and reconcile, continuing a refresh that was interrupted."""
    return Refresh(
        _open_source(spark, args),
        Staging(spark, args.staging),
        _open_warehouse(spark, args),
    ).run()


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the warehouse straight from the source, without CSV in between."""
    publish(_open_source(spark, args), _open_warehouse(spark, args))
    return profile_tables(base_tables(spark, args.namespace))


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build one of the further warehouse tables from the source, or add the archive to the fact."""
    return TABLE_BUILDERS[args.name](_folder(spark, args), _open_warehouse(spark, args))


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the stored fact's KPIs in a date window with expected figures."""
    figures = dict(args.expect) if args.expect else PUBLISHED_FIGURES
    return verify_kpis(
        _open_warehouse(spark, args), Selection(start=args.start, end=args.end), figures
    )


def _sidebar(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the choices of the dashboard's slicers and date picker."""
    return sidebar(_open_warehouse(spark, args)).orderBy("slicer", "position")


def _page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a dashboard page. 'All', or half a date range, does not filter."""
    return PAGES[args.name](
        _open_warehouse(spark, args), _selection_from_args(args)
    ).orderBy("panel", "position")


def _chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one dashboard chart. 'All', or half a date range, does not filter."""
    return chart(_open_warehouse(spark, args), args.name, _selection_from_args(args))


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored fact up to date with the order feed."""
    log.info(
        "orders rebuilt: %s",
        refresh_fact(_folder(spark, args), _open_warehouse(spark, args)),
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Bring the fact and the product dimension to one cut-off of both change feeds."""
    catch_up(_folder(spark, args), _open_warehouse(spark, args), args.cut_off)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold pending patches into the stored fact and merge its small files."""
    return compact_fact(_open_warehouse(spark, args), args.target_bytes)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload one range of order dates in the stored fact."""
    source = _folder(spark, args)
    corrected = (
        model.with_order_changes_applied(source) if args.with_changes else source
    )
    log.info(
        "months rewritten: %s",
        backfill_range(corrected, _open_warehouse(spark, args), args.start, args.end),
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one batch of changes into a maintained table."""
    target = MERGE_TARGETS[args.name](spark, _folder(spark, args), args.state)
    target.merge(spark.read.parquet(args.changes))
    return target.read()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job on the files arriving in a folder."""
    job_type = STREAM_JOBS[args.name]
    appends = issubclass(job_type, lines.FactAppend)
    if appends and "namespace" not in args:
        raise SourceError("this job appends to a warehouse; name it with --namespace")
    source = _folder(spark, args) if args.source else _MissingSource()
    job = job_type(
        spark, source, args.state, *([_open_warehouse(spark, args)] if appends else [])
    )
    job.start(job.watch(args.landing, args.batch_bytes), args.every).awaitTermination()
    return job.read()


def _figure(text: str) -> tuple[str, Figure]:
    metric, _, numbers = text.partition("=")
    expected, _, allowed = numbers.partition(":")
    if metric not in KPIS:
        raise ArgumentTypeError(f"{metric!r} is not one of {', '.join(KPIS)}")
    try:
        return metric, Figure(Decimal(expected), Decimal(allowed or 0))
    except InvalidOperation:
        raise ArgumentTypeError(
            f"{text!r} is not METRIC=VALUE or METRIC=VALUE:ALLOWED"
        ) from None


def build_parser() -> ArgumentParser:
    """The parser of all subcommands."""
    output, folder, database, staging, warehouse, state = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    output.add_argument(
        "--output", help="new folder to save the whole result in, as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: %(default)s)"
    )
    folder.add_argument(
        "--source",
        required=True,
        help="folder with one <table>.parquet per source table",
    )
    database.add_argument(
        "--source", required=True, help="folder of Parquet tables, or a jdbc: URL"
    )
    database.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of key=value lines, such as user and password",
    )
    database.add_argument(
        "--connections", type=int, default=8, help="parallel readers per database table"
    )
    staging.add_argument(
        "--staging", required=True, help="folder for the staged CSV files"
    )
    warehouse.add_argument(
        "--namespace", required=True, help="catalog namespace of the warehouse"
    )
    warehouse.add_argument(
        "--location", help="folder for the namespace, if it has to be created"
    )
    state.add_argument(
        "--state",
        required=True,
        help="folder where the job keeps its tables and progress",
    )

    parser = ArgumentParser(prog="salesmart", description="Sales analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the ready-made reports and jobs.")

    def command(handler: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        return added

    command(_run, folder, output).add_argument(
        "name", choices=discover_jobs(), metavar="name"
    )
    command(_profile, database, output)
    command(_preflight, database, output)
    command(_extract, database, staging, output)
    command(_load, staging, warehouse, output)
    command(_refresh, database, staging, warehouse, output)
    command(_publish, database, warehouse, output)
    command(_build, folder, warehouse, output).add_argument(
        "name", choices=TABLE_BUILDERS
    )
    command(_sidebar, warehouse, output)
    command(_apply_changes, folder, warehouse)
    command(_catch_up, folder, warehouse).add_argument(
        "--cut-off", type=datetime.fromisoformat, required=True
    )
    command(_compact, warehouse, output).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )

    verify = command(_verify, warehouse, output)
    verify.add_argument(
        "--start", type=date.fromisoformat, default=PUBLISHED_WINDOW.start
    )
    verify.add_argument("--end", type=date.fromisoformat, default=PUBLISHED_WINDOW.end)
    verify.add_argument(
        "--expect", type=_figure, action="append", metavar="METRIC=VALUE[:ALLOWED]"
    )

    for handler, names in [(_page, PAGES), (_chart, CHARTS)]:
        shown = command(handler, warehouse, output)
        shown.add_argument("name", choices=names)
        for slicer in SLICER_COLUMNS:
            shown.add_argument(f"--{slicer}")
        shown.add_argument("--start", type=date.fromisoformat)
        shown.add_argument("--end", type=date.fromisoformat)

    backfill = command(_backfill, folder, warehouse)
    backfill.add_argument("--start", type=date.fromisoformat, required=True)
    backfill.add_argument("--end", type=date.fromisoformat, required=True)
    backfill.add_argument(
        "--with-changes",
        action="store_true",
        help="apply the source's order feed first",
    )

    merge = command(_merge, folder, state, output)
    merge.add_argument("name", choices=MERGE_TARGETS)
    merge.add_argument(
        "--changes", required=True, help="Parquet files with the batch of changes"
    )

    stream = command(_stream, state, output)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--source", help="folder with the static tables, for the jobs that look any up"
    )
    stream.add_argument(
        "--namespace",
        default=SUPPRESS,
        help="the warehouse, for the jobs that append to its fact",
    )
    stream.add_argument(
        "--location", help="folder for the namespace, if it has to be created"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="size of the files that a batch takes",
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, run in discover_jobs().items():
            print(f"{name:32}{run.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    # A warehouse has to outlive the command that loads it, which takes a metastore.
    settings = (
        {"spark.sql.catalogImplementation": "hive"} if "namespace" in args else {}
    )
    spark = SparkSession.getActiveSession() or build_session(
        f"salesmart {args.command}", settings
    )
    try:
        result = args.handler(spark, args)
    except (SourceError, ReconciliationError) as failure:
        print(f"salesmart {args.command}: {failure}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=40)
    return 0
