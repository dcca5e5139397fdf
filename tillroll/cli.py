"""Load, clean and report on retail invoice lines, at any location that Spark can reach."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillroll.jobs import changes, corrections, incremental, loading, reports, staging
from tillroll.operators.cleaning import select_lines
from tillroll.plans.catalogue import all_queries
from tillroll.schema import (
    CORRECTION_SCHEMA,
    FEED_SCHEMA,
    HOME_COUNTRY,
    LINE_SCHEMA,
    RETURN_PREFIX,
)
from tillroll.session import build_session
from tillroll.sinks.csv import write_csv
from tillroll.streaming import feed, intake
from tillroll.workspace import materialise

STREAMS = {
    "clean_sales": feed.start_clean_sales,
    "daily_country_sales": feed.start_daily_country_sales,
    "invoice_totals": feed.start_invoice_totals,
    "quick_cancellations": feed.start_quick_cancellations,
    "return_rate": feed.start_return_rate,
    "top_customers_by_country": feed.start_top_customers_by_country,
}
STORES = {
    "corrected_sales": corrections.apply_line_corrections,
    "customer_profiles": incremental.upsert_customer_profiles,
    "monthly_sales": incremental.refresh_monthly_sales,
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Go from a folder of zipped workbooks to the thirteen reports, and print the summary."""
    summary = reports.archives_to_reports(
        spark, args.archives, args.out, args.home, args.prefix
    )
    summary.show(vertical=True)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Convert the zipped workbooks that are new to staged CSV."""
    ledger = staging.stage_archives(spark, args.archives, args.out)
    ledger.groupBy("status").count().orderBy("status").show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Write the thirteen reports from typed Parquet lines, or from CSV exports."""
    if args.format == "csv":
        rows = loading.load_csv_exports(spark, args.lines, f"{args.out}/unusable")
        raw = materialise(select_lines(rows))
    else:
        raw = spark.read.parquet(args.lines).select(*LINE_SCHEMA.fieldNames())
    reports.publish_reports(raw, args.out, args.home, args.prefix).show(truncate=False)


def publish_net(spark: SparkSession, args: Namespace) -> None:
    """Write the top products, customers and lines net of returns, from typed Parquet lines."""
    reports.publish_net_top_lists(spark.read.parquet(args.lines), args.out)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Write the figures that differ between two publications of the reports, as CSV."""
    write_csv(changes.diff_reports(spark, args.old, args.new), args.out)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean a folder of CSV exports into a Parquet sales table."""
    loading.csv_to_clean_sales(spark, args.exports, args.out)


def watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Append the sales of each CSV export that arrives in a folder."""
    intake.start_csv_intake(
        spark, args.exports, args.out, args.every
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the line feed."""
    STREAMS[args.name](
        feed.read_feed(spark, args.feed), args.out, args.every
    ).awaitTermination()


def apply_load(spark: SparkSession, args: Namespace) -> None:
    """Merge one Parquet load of the line feed, or of corrections to it, into a stored table."""
    load = spark.read.parquet(args.load)
    corrects = "correction_id" in load.columns
    if corrects and args.name != "corrected_sales":
        raise SystemExit(f"tillroll: {args.name} cannot take corrections")
    schema = CORRECTION_SCHEMA if corrects else FEED_SCHEMA
    STORES[args.name](load.select(*schema.fieldNames()), args.store)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables; preview it, or save it with --out."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.printSchema()
        result.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """The parser of all commands; each sets ``action`` to the function that carries it out."""
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *locations: str, names: Iterable[str] = ()
    ) -> ArgumentParser:
        text, choices = action.__doc__, sorted(names)
        sub = commands.add_parser(
            action.__name__.replace("_", "-"), help=text, description=text
        )
        sub.set_defaults(action=action)
        if choices:
            sub.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for location in locations:
            sub.add_argument(location)
        return sub

    from_archives = command(run, "archives", "out")
    from_lines = command(publish, "lines", "out")
    from_lines.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    for reporting in (from_archives, from_lines):
        reporting.add_argument("--home", default=HOME_COUNTRY, help="the home market")
        reporting.add_argument(
            "--prefix", default=RETURN_PREFIX, help="what marks a return"
        )

    command(publish_net, "lines", "out")
    command(compare, "old", "new", "out")
    command(stage, "archives", "out")
    command(load_csv, "exports", "out")
    command(apply_load, "load", "store", names=STORES)

    of_files = command(watch_csv, "exports", "out")
    of_lines = command(stream, "feed", "out", names=STREAMS)
    for streaming in (of_files, of_lines):
        streaming.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    ready_made = command(query, "data_dir", names=all_queries())
    ready_made.add_argument(
        "--out", help="a new folder for the whole result, as Parquet"
    )
    ready_made.add_argument(
        "--rows", type=int, default=20, help="how many rows to preview"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (AnalysisException, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"tillroll: {error}") from error
