"""Load, maintain and analyse a store of product reviews."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starledger.catalog import DUMP_JOBS, JOBS
from starledger.parameters import parse_settings, get_parameter_parsers
from starledger.plans import compaction, export, ingest, recovery, report
from starledger.quality import folder_audit
from starledger.session import build_session
from starledger.sources.database import Database, MissingTableError
from starledger.sources.dumps import DumpFolder
from starledger.sources.scratch import scratch_scope
from starledger.sources.store import STORE_FOLDER, ReviewStore
from starledger.streaming.loads import require_no_unreadable_files, watch_folder
from starledger.streaming.runner import StreamEndedError, StreamJob

logger = logging.getLogger(__name__)

_EXPECTED_ERRORS = (
    FileNotFoundError,
    MissingTableError,
    StreamEndedError,
    ingest.UnreadableFilesError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = parse_command(argv)
    if args.command == "jobs":
        _print_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starledger").setLevel(logging.INFO)
    try:
        execute(build_session(), args)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and clean up its scratch data."""
    with scratch_scope(spark):
        args.action(spark, args)


def parse_command(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message on an unknown command."""
    parser = argparse.ArgumentParser(prog="starledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--data_folder", default="data", help="the dumps (default: data)"
        )
        subparser.add_argument(
            "--store", help=f"the store (default: DATA_FOLDER/{STORE_FOLDER})"
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("ingest", _ingest).add_argument(
        "--skip_copies",
        action="store_true",
        help="skip files whose name and content are known",
    )
    report_parser = add_command("generate_report", _generate_report)
    report_parser.add_argument(
        "--output",
        help=f"the report's folder (default: DATA_FOLDER/{report.OUTPUT_FOLDER})",
    )
    report_parser.add_argument(
        "--count_loaded",
        action="store_true",
        help="also count each month's loaded reviews",
    )
    add_command("watch", _watch).add_argument(
        "--interval",
        help='keep watching, for example every "5 minutes" (default: look once)',
    )
    add_command("compact", _compact)
    add_command("recover", _recover)
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--output", help="a new folder that gets the whole answer as Parquet"
    )
    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument(
        "--output", help="a folder that keeps the tables dump_files and dump_lines"
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=sorted(JOBS), metavar="JOB", help="a name that `jobs` lists"
    )
    run_parser.add_argument(
        "--tables", help="a folder of Parquet tables to read instead of the store"
    )
    run_parser.add_argument(
        "--output", help="a folder that keeps the result and the job's own tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    subparsers.add_parser("jobs", help=_print_jobs.__doc__)
    for subparser in (sql_parser, audit_parser, run_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: 20)"
        )

    args = parser.parse_args(argv)
    if "store" in args:
        args.store = args.store or f"{args.data_folder}/{STORE_FOLDER}"
    if "job" in args:
        try:
            args.parameters = parse_settings(JOBS[args.job], args.set)
        except ValueError as error:
            run_parser.error(str(error))
    return args


def _print_jobs() -> None:
    """List the jobs that `run` takes, with their parameters."""
    for name, job in sorted(JOBS.items()):
        print(
            name,
            *(f"[--set {parameter}=...]" for parameter in get_parameter_parsers(job)),
        )
        print("   ", inspect.getdoc(job).splitlines()[0])


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dumps that have not been loaded yet."""
    folder = DumpFolder(spark, args.data_folder)
    store = ReviewStore(spark, args.store)
    ingest.record_run(store, ingest.ingest(folder, store.create(), args.skip_copies))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit all files in the data folder without ingesting them."""
    _show(folder_audit.audit_folder(spark, args.data_folder, args.output), args)


def _generate_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the standard analyses and their chart data."""
    output_dir = args.output or f"{args.data_folder}/{report.OUTPUT_FOLDER}"
    report.write_store_report(
        ReviewStore(spark, args.store), output_dir, args.count_loaded
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new dump files into the store as they arrive."""
    folder = DumpFolder(spark, args.data_folder)
    job = StreamJob(
        ReviewStore(spark, args.store).create(), "watch_folder", args.interval
    )
    watch_folder(job, folder).awaitTermination()
    require_no_unreadable_files(job, folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the store's small files and drop superseded rows from both logs."""
    compaction.compact_all(Database(spark, args.store))


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and load quarantined feed records with recoverable errors."""
    recovery.recover(ReviewStore(spark, args.store))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the current rows of reviews and review_images."""
    store = ReviewStore(spark, args.store)
    version = store.latest()
    reviews, images = (
        store.current(table, version) for table in ("reviews", "review_images")
    )
    result = export.build_review_query(args.query, reviews, images)
    _show(
        export.write_query_result(result, args.output) if args.output else result, args
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis, audit, model or other job by name."""
    job = JOBS[args.job]
    dir_params = inspect.signature(job).parameters.keys() & {"output_dir", "store_dir"}
    job_kwargs = dict.fromkeys(dir_params, args.output) | args.parameters
    tables_dir = args.tables or args.store
    if args.job in DUMP_JOBS and not args.tables:
        tables_dir = folder_audit.build_audit_database(
            spark, args.data_folder, args.store
        ).path
    result = job(spark, tables_dir, **job_kwargs)
    if args.output:
        output_db = Database(spark, args.output)
        table = f"{args.job}_result"
        result = output_db.publish(table, result)
        logger.info("%s: %s", table, *output_db.locations(table))
    _show(result, args)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)
