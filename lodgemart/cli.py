"""Command-line interface for ``python -m lodgemart``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgemart.jobs import JOB_GROUPS, JOBS
from lodgemart.plans.catalog import SCHEMA, publish_marts
from lodgemart.plans.refresh import DataTestsFailed, refresh_warehouse
from lodgemart.plans.views import create_views, list_published_tables
from lodgemart.session import build_session, tune_shuffle_partitions
from lodgemart.sources.extracts import MalformedExtract
from lodgemart.sources.files import total_bytes
from lodgemart.sources.warehouse import Warehouse

SHOWN_ROWS = 60
SHOWN_CHARACTERS = 40


def _create_session(data_dir: str) -> SparkSession:
    spark = build_session()
    tune_shuffle_partitions(spark, total_bytes(spark, data_dir))
    return spark


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(SHOWN_ROWS, SHOWN_CHARACTERS)


def _refresh(given: argparse.Namespace) -> None:
    summary = refresh_warehouse(
        _create_session(given.extracts),
        given.extracts,
        given.warehouse,
        gate=given.gate,
        retry_delay=given.retry_delay,
        unknown_members=given.unknown_members,
        facts_by_day=given.facts_by_day,
        lists_dir=given.lists,
    )
    _write_or_show(summary)


def _run(given: argparse.Namespace) -> None:
    job = JOBS[given.job]
    accepts_warehouse_dir = "warehouse_dir" in inspect.signature(job).parameters
    options = {"warehouse_dir": given.warehouse} if accepts_warehouse_dir else {}
    _write_or_show(
        job(_create_session(given.tables), given.tables, **options), given.output
    )


def _list_jobs(given: argparse.Namespace) -> None:
    for group, jobs in JOB_GROUPS.items():
        print(group)
        for job in jobs:
            print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}")


def _sql(given: argparse.Namespace) -> None:
    spark = _create_session(given.warehouse)
    create_views(spark, given.warehouse)
    _write_or_show(spark.sql(given.statement), given.output)


def _publish(given: argparse.Namespace) -> None:
    publish_marts(
        Warehouse(_create_session(given.warehouse), given.warehouse), given.schema
    )


def _list_tables(given: argparse.Namespace) -> None:
    _write_or_show(
        list_published_tables(_create_session(given.warehouse), given.warehouse)
    )


def _compact(given: argparse.Namespace) -> None:
    warehouse = Warehouse(_create_session(given.warehouse), given.warehouse)
    warehouse.compact(given.table)
    print(*warehouse.current_paths(given.table))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodgemart", description="A hotel group's warehouse."
    )
    subparsers = parser.add_subparsers(required=True)
    warehouse_help = "folder of the warehouse"
    output_help = (
        "new folder for the result as Parquet; without it the first rows are shown"
    )

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "rebuild the warehouse from CSV extracts"
    )
    refresh.add_argument(
        "extracts", help="folder that holds <table>.csv for each extract"
    )
    refresh.add_argument("warehouse", help=warehouse_help)
    refresh.add_argument(
        "--gate",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="let failing data tests block dependent tables and fail the run (the default)",
    )
    refresh.add_argument(
        "--unknown-members",
        action="store_true",
        help="give every dimension a row for the facts whose value is missing",
    )
    refresh.add_argument(
        "--facts-by-day", action="store_true", help="partition the facts by day"
    )
    refresh.add_argument(
        "--lists", help="folder of source tables with the two hand-kept lists"
    )
    refresh.add_argument(
        "--retry-delay",
        type=float,
        default=120,
        help="seconds before a failed stage is retried",
    )

    run = add_command("run", _run, "run one job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument(
        "tables", help="a warehouse, or a folder that holds each <table>.parquet"
    )
    run.add_argument(
        "--warehouse", help="where the job keeps its tables; scratch space if omitted"
    )
    run.add_argument("--output", help=output_help)

    add_command("jobs", _list_jobs, "list the jobs")

    sql = add_command(
        "sql", _sql, "run a Spark SQL statement on the warehouse's tables"
    )
    sql.add_argument("warehouse", help=warehouse_help)
    sql.add_argument("statement")
    sql.add_argument("--output", help=output_help)

    publish = add_command(
        "publish", _publish, "name the stored marts in Spark's catalog"
    )
    publish.add_argument("warehouse", help=warehouse_help)
    publish.add_argument(
        "--schema", default=SCHEMA, help="where they go; by default %(default)s"
    )

    tables = add_command("tables", _list_tables, "list the warehouse's tables")
    tables.add_argument("warehouse", help=warehouse_help)

    compact = add_command(
        "compact", _compact, "store a table as one plain Parquet folder"
    )
    compact.add_argument("warehouse", help=warehouse_help)
    compact.add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if its input is missing, malformed or fails a data test."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lodgemart").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    try:
        args.action(args)
    except (
        DataTestsFailed,
        FileExistsError,
        FileNotFoundError,
        MalformedExtract,
    ) as exc:
        print(f"lodgemart: {exc}", file=sys.stderr)
        return 1
    return 0
