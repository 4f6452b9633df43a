"""Build both reports for each trip file separately, treating its lines as an ordered stream.

Each report drops late trips, whose window was closed by an earlier line, and the literal count is computed in line
order. This job matches previously published files even when the input was unsorted. Each line carries its position
in the file, so a large file is still read, checked for late trips and aggregated in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.lateness import is_late, with_closings
from cabtally.operators.literal_count import fold_states, single_trip_states
from cabtally.operators.parsing import require_valid
from cabtally.operators.windows import merged_metric_aggregates, single_trip_totals
from cabtally.plans.reports.file_job import (
    QUARANTINE_DIR,
    DEFAULT_REPORT_CONFIG,
    ReportFiles,
)
from cabtally.plans.reports.tallies import parse_report_input
from cabtally.rules import ReportRule
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.replay import write_landed_files, restore_file_names
from cabtally.sources.scratch import materialize, create_scratch_folder, short_lived
from cabtally.sources.tables import read_table
from cabtally.sources.text import (
    read_lines_with_position,
    write_file_per_key,
    write_lines,
)

REPORTS_DIR = "reports"
OUTPUT_FILE_KEY = ("file_name", "report_file")
FILE_WINDOW_KEY = ("file_name", *VENDOR_WINDOW_KEY)
LINE_POSITION_COLUMNS = ("file_name", "pickup_ts", "arrival")


def write_reports_per_file(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    strict: bool = False,
    reports: ReportFiles = DEFAULT_REPORT_CONFIG,
) -> None:
    """Write each input file's reports to `reports/file_name=NAME/report_file=REPORT`, overwriting existing output.

    Each partition directory holds one text file, which is empty if the report has no rows. Invalid lines are written
    unchanged to `quarantine`. In strict mode they raise `InvalidLineError` instead, before any output is modified.
    """
    with short_lived(spark):
        parsed_df = materialize(
            parse_report_input(
                read_lines_with_position(spark, input_path),
                reports.zone,
                "file_name",
                "arrival",
            )
        )
        invalid_df = parsed_df.where("line_text IS NOT NULL").select("line_text")
        if strict:
            require_valid(invalid_df)
        write_lines(invalid_df.hint("rebalance"), f"{output_dir}/{QUARANTINE_DIR}")

        report_file_col = F.explode(
            F.lit([rule.file_name for rule in reports.rules])
        ).alias("report_file")
        output_keys_df = (
            parsed_df.select("file_name").distinct().select("*", report_file_col)
        )
        write_file_per_key(
            build_report_lines_per_file(parsed_df, reports),
            output_keys_df,
            f"{output_dir}/{REPORTS_DIR}",
        )


def build_report_lines_per_file(
    trips_df: DataFrame, reports: ReportFiles = DEFAULT_REPORT_CONFIG
) -> DataFrame:
    """Build `line_text` rows per `file_name` and `report_file` from materialized trips with an `arrival` position."""
    airport_rule = reports.airport_rule
    long_trip_rule = reports.long_trip_rule
    airport_trips_df = _filter_on_time_trips(
        single_trip_totals(trips_df, airport_rule, *LINE_POSITION_COLUMNS), airport_rule
    )
    airport_totals_df = airport_trips_df.groupBy(*FILE_WINDOW_KEY).agg(
        *merged_metric_aggregates()
    )
    states_df = _filter_on_time_trips(
        single_trip_states(trips_df, long_trip_rule, *LINE_POSITION_COLUMNS),
        long_trip_rule,
    )
    long_trip_totals_df = fold_states(
        states_df, long_trip_rule, FILE_WINDOW_KEY, order=["arrival"]
    )

    def format_lines(totals_df: DataFrame, rule: ReportRule) -> DataFrame:
        return reports.lines(
            totals_df, rule, "file_name", F.lit(rule.file_name).alias("report_file")
        )

    return format_lines(airport_totals_df, airport_rule).union(
        format_lines(long_trip_totals_df, long_trip_rule)
    )


def _filter_on_time_trips(trips_df: DataFrame, rule: ReportRule) -> DataFrame:
    return with_closings(trips_df, rule.window, keys=["file_name"]).where(~is_late())


def read_reports_per_file(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-file reports into `file_name`, `report_file` and `report_line` columns."""
    lines_df = spark.read.schema(
        "value string, file_name string, report_file string"
    ).text(f"{output_dir}/{REPORTS_DIR}")
    return lines_df.select(*OUTPUT_FILE_KEY, F.col("value").alias("report_line"))


def run_both_reports_file_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both reports on each landed file in line order, dropping late trips and using literal counting mode."""
    lines_df = read_table(spark, sf_dir, "trip_lines")
    input_dir = create_scratch_folder(spark, "lines")
    output_dir = create_scratch_folder(spark, "reports")
    write_landed_files(lines_df, input_dir)
    write_reports_per_file(spark, input_dir, output_dir)
    return restore_file_names(read_reports_per_file(spark, output_dir), lines_df)
