"""Keep a customer and order warehouse, or report straight from delivered files."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.times import utc_now
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.orders import RECENT_DAYS
from tallyhouse.plans import direct, maintenance, publishing
from tallyhouse.plans.warehouse import run_warehouse
from tallyhouse.reports.warehouse import all_reports
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.landing import read_landing
from tallyhouse.storage.tables import TableStore


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    if not any([args.init, args.reset, args.run, args.report, args.publish]):
        raise SystemExit(
            "Nothing to do: give --init, --reset, --run, --report or --publish."
        )
    store = TableStore(spark, args.warehouse)
    files = read_landing(spark, args.run) if args.run else None
    run_warehouse(
        store,
        files,
        initialize=args.init,
        reset=args.reset,
        require_time=args.require_time,
        loose_ids=args.loose_ids,
    )
    if args.publish:
        publishing.publish(store.snapshot(), Database.from_environment(spark))
    if args.run or args.report:
        customers, orders = map(store.snapshot().read, ("customers", "orders"))
        _output_results(
            all_reports(customers, orders, args.as_of, args.days), args.output
        )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.warehouse)
    with store.transaction() as tables:
        if args.rekey:
            requests = spark.read.schema(schemas.REKEY_REQUESTS).parquet(args.rekey)
            maintenance.rekey_customers(tables, requests, utc_now())
        if args.delete:
            requests = spark.read.schema(schemas.DELETE_REQUESTS).parquet(args.delete)
            maintenance.delete_customers(tables, requests)
        if args.replay_dead_letters:
            maintenance.replay_dead_letters(tables, utc_now())
        if args.remove_reloads:
            maintenance.remove_reloads(tables)
        if args.compact:
            maintenance.compact(tables)
    store.clean_up()
    if args.list_unused:
        store.unlisted_files().select("path").write.text(args.list_unused)


def _direct(spark: SparkSession, args: argparse.Namespace) -> None:
    job = direct.exploratory_reports if args.explore else direct.direct_reports
    files = union_by_name(read_landing(spark, path) for path in args.landing)
    result = job(files, args.as_of, args.days)
    _output_results(result.reports, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_results(
        {args.query.__name__: args.query(spark, args.data_dir)}, args.output
    )


def _output_results(results: Mapping[str, DataFrame], output_dir: str | None) -> None:
    for name, df in results.items():
        if output_dir:
            df.write.parquet(f"{output_dir}/{name}")
        else:
            print(name)
            df.show(truncate=False)


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"tallyhouse.queries.{name}")
    except (AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the results here instead of showing a few rows"
    )
    period_parser = argparse.ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="report time (default: now)"
    )
    period_parser.add_argument(
        "--days", type=int, default=RECENT_DAYS, help="days that count as recent"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add = add_command(
        "warehouse", _warehouse, "create, load and report", period_parser, output_parser
    )
    add("warehouse", help="the warehouse's folder")
    add("--init", action="store_true", help="create the tables that are missing")
    add("--reset", action="store_true", help="start again from empty tables")
    add("--run", metavar="LANDING", help="load this folder's new files, then report")
    add(
        "--require-time",
        action="store_true",
        help="reject orders without a readable time",
    )
    add(
        "--loose-ids",
        action="store_true",
        help="ignore case, accents and end spaces in ids",
    )
    add("--report", action="store_true", help="report without loading")
    add(
        "--publish", action="store_true", help="copy the tables to $TALLYHOUSE_JDBC_URL"
    )

    add = add_command(
        "maintain", _maintain, "change a warehouse between loads, all at once"
    )
    add("warehouse", help="the warehouse's folder")
    add(
        "--rekey",
        metavar="REQUESTS",
        help="Parquet rows of old_id, new_id and requested_at",
    )
    add(
        "--delete",
        metavar="REQUESTS",
        help="Parquet rows of customer_id and requested_at",
    )
    add(
        "--replay-dead-letters",
        action="store_true",
        help="recover items that came too early",
    )
    add(
        "--remove-reloads",
        action="store_true",
        help="drop items that were loaded again",
    )
    add(
        "--compact",
        action="store_true",
        help="merge the small files of the appended tables",
    )
    add(
        "--list-unused",
        metavar="OUTPUT",
        help="write the paths of the replaced data files here",
    )

    add = add_command(
        "direct", _direct, "report from files alone", period_parser, output_parser
    )
    add(
        "landing",
        nargs="+",
        help="customer CSV and order XML files, or folders of them",
    )
    add("--explore", action="store_true", help="reject nothing and keep null groups")

    add = add_command(
        "query", _query, "run a ready-made query on a data set", output_parser
    )
    add(
        "query",
        type=_ready_made,
        help="module and name, such as reports.cohort_retention",
    )
    add("data_dir", help="the data set's folder")
    return parser
