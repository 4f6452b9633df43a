"""Command-line entry point. Run it with `python -m cabtally`, or pass this file to `spark-submit`."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cabtally.catalog import FEED_JOBS, writes_output, summary, discover_table_jobs
from cabtally.functions.times import MINUTE
from cabtally.operators.parsing import InvalidLineError
from cabtally.plans.ingest.load import load_files
from cabtally.plans.reports.batch import Reading
from cabtally.plans.reports.file_job import ReportFiles, write_reports
from cabtally.plans.reports.file_order import write_reports_per_file
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE, AirportRule, LongTripRule
from cabtally.session import build_session
from cabtally.sources.parquet import write_parquet
from cabtally.streaming.job import StreamJob
from cabtally.streaming.replay import JobFactory
from cabtally.streaming.text_files import StreamingLoad, StreamingReportFiles

# CLI options for the two report rules, as (flag, default, help text).
RULE_OPTIONS = (
    ("--rate-code", AIRPORT_RULE.rate_code, "rate code of airport trips"),
    (
        "--min-passengers",
        AIRPORT_RULE.min_passengers,
        "least passengers of an airport trip",
    ),
    (
        "--airport-window",
        AIRPORT_RULE.window // MINUTE,
        "minutes in a window of the airport report",
    ),
    ("--min-minutes", LONG_TRIP_RULE.min_minutes, "least minutes of a long trip"),
    ("--min-trips", LONG_TRIP_RULE.min_trips, "least long trips in a reported window"),
    (
        "--long-trip-window",
        LONG_TRIP_RULE.window // MINUTE,
        "minutes in a window of the long-trip report",
    ),
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "run"
        and options.store
        and not writes_output(discover_table_jobs()[options.job])
    ):
        parser.error(f"{options.job} has no files or tables of its own to store")
    if options.command == "list":
        for name, job in sorted(discover_table_jobs().items()):
            print(f"{name:32} {summary(job)}")
        return 0
    try:
        options.run(spark or build_session(), options)
    except InvalidLineError as error:
        print(
            f"Invalid line, nothing of its batch was written: {error}", file=sys.stderr
        )
        return 1
    return 0


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read trip text files and write both report files, overwriting existing output."""
    write_reports(
        spark,
        options.input,
        options.output,
        options.reading,
        options.strict,
        _build_report_files(options),
    )


def _run_file_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write both reports per text file, processing lines in order, dropping late trips and using literal counting mode."""
    write_reports_per_file(
        spark,
        options.input,
        options.output,
        options.strict,
        _build_report_files(options),
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load trip text files into a typed trip table and a quarantine table, overwriting existing output."""
    load_files(spark, options.input, options.output, options.zone, options.strict)


def _run_stream_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the text files that arrived since the last run, and write both cumulative report files."""
    job_kwargs = {
        "reports": _build_report_files(options),
        "reading": options.reading,
        "strict": options.strict,
    }
    job = _build_stream_job(
        StreamingReportFiles,
        spark,
        options,
        **job_kwargs,
        publish_every_batch=options.follow,
    )
    _advance(job, options.follow, input_ends=True)


def _run_stream_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the text files that arrived since the last run to a typed trip table and a quarantine table."""
    _advance(
        _build_stream_job(
            StreamingLoad, spark, options, zone=options.zone, strict=options.strict
        ),
        options.follow,
    )


def _run_stream_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files of feed messages that arrived since the last run."""
    job = _build_stream_job(FEED_JOBS[options.job], spark, options)
    _advance(job, options.follow, options.finish)
    if options.export:
        write_parquet(job.result(), options.export, "error")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the listed jobs on a data directory, and show or write its result."""
    job_kwargs = {"output": options.store} if options.store else {}
    result = discover_table_jobs()[options.job](spark, options.data, **job_kwargs)
    if options.output:
        write_parquet(
            result, options.output, "overwrite" if options.replace else "error"
        )
    else:
        result.show(truncate=False)


def _advance(job: StreamJob, follow: bool, input_ends: bool = False) -> None:
    if follow:
        job.run()
    elif input_ends:
        job.finish()
    else:
        job.catch_up()


def _build_stream_job(
    job_factory: JobFactory,
    spark: SparkSession,
    options: argparse.Namespace,
    **job_kwargs: object,
) -> StreamJob:
    paths = options.input, options.output, options.checkpoint
    return job_factory(
        spark, *paths, max_files_per_batch=options.max_files, **job_kwargs
    )


def _build_report_files(options: argparse.Namespace) -> ReportFiles:
    return ReportFiles(
        AirportRule(
            options.rate_code, options.min_passengers, options.airport_window * MINUTE
        ),
        LongTripRule(
            options.min_minutes, options.min_trips, options.long_trip_window * MINUTE
        ),
        options.zone,
        single_file=not options.parts,
    )


def _build_parser() -> argparse.ArgumentParser:
    path_args, text_args, rule_args, mode_args, stream_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    path_args.add_argument(
        "--input",
        required=True,
        help="folder of input files; batch jobs also take one file",
    )
    path_args.add_argument("--output", required=True, help="folder to write to")
    text_args.add_argument(
        "--zone",
        default="UTC",
        help="time zone of the times in the files (default: %(default)s)",
    )
    text_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on any invalid line instead of setting it aside",
    )
    choices = [mode.value for mode in Reading]
    mode_args.add_argument(
        "--reading",
        choices=choices,
        default=Reading.DOCUMENTED,
        help="how long trips are counted",
    )
    for flag, default, help_text in RULE_OPTIONS:
        rule_args.add_argument(
            flag,
            type=int,
            default=default,
            metavar="N",
            help=f"{help_text} (default: %(default)s)",
        )
    rule_args.add_argument(
        "--parts",
        action="store_true",
        help="write each report as a folder of part files",
    )
    stream_args.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    stream_args.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="most files in a batch (default: all new ones)",
    )
    stream_args.add_argument(
        "--follow", action="store_true", help="keep running and wait for more files"
    )

    parser = argparse.ArgumentParser(
        prog="cabtally", description="Cab trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("reports", _run_reports, path_args, text_args, rule_args, mode_args)
    add_command("file-reports", _run_file_reports, path_args, text_args, rule_args)
    add_command("load", _run_load, path_args, text_args)
    add_command(
        "stream-reports",
        _run_stream_reports,
        path_args,
        stream_args,
        text_args,
        rule_args,
        mode_args,
    )
    add_command("stream-load", _run_stream_load, path_args, stream_args, text_args)

    feed_parser = add_command("stream-feed", _run_stream_feed, path_args, stream_args)
    feed_parser.add_argument(
        "job", choices=FEED_JOBS, metavar="JOB", help="one of: %(choices)s"
    )
    feed_parser.add_argument(
        "--finish",
        action="store_true",
        help="end the input and publish what is still held back",
    )
    feed_parser.add_argument(
        "--export",
        help="new folder for the job's current result as a plain Parquet table",
    )

    subparsers.add_parser("list", help="Name and describe the jobs that `run` takes.")
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=discover_table_jobs(),
        metavar="JOB",
        help="a name from `cabtally list`",
    )
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--replace", action="store_true", help="replace the output if it exists"
    )
    run_parser.add_argument(
        "--store",
        help="lasting folder for the job's own files and tables, which otherwise go to scratch",
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
