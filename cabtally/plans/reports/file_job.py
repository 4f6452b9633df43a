"""End-to-end batch job that reads trip text files and writes both report files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.line_format import report_line
from cabtally.operators.literal_count import fold_states, single_trip_states
from cabtally.operators.parsing import require_valid
from cabtally.operators.windows import with_report_columns
from cabtally.plans.reports.batch import Reading
from cabtally.plans.reports.tallies import (
    parse_report_input,
    extract_invalid_lines,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from cabtally.rules import (
    AIRPORT_RULE,
    REPORT_RULES,
    LONG_TRIP_RULE,
    AirportRule,
    LongTripRule,
    ReportRule,
)
from cabtally.sources.replay import stage_lines_as_files
from cabtally.sources.scratch import materialize, create_scratch_folder, short_lived
from cabtally.sources.text import (
    read_lines,
    read_report_files,
    write_lines,
    write_report_file,
)

QUARANTINE_DIR = "quarantine"


@dataclass(frozen=True)
class ReportFiles:
    """Configuration for both report files. Input and report timestamps are local times in the time zone `zone`."""

    airport_rule: AirportRule = AIRPORT_RULE
    long_trip_rule: LongTripRule = LONG_TRIP_RULE
    zone: str = "UTC"
    single_file: bool = True

    @property
    def rules(self) -> tuple[ReportRule, ...]:
        return self.airport_rule, self.long_trip_rule

    def lines(
        self, totals_df: DataFrame, rule: ReportRule, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Format a rule's reportable window totals as `line_text` values of the form `(a,b,...)`."""
        local_time_cols = {
            name: F.from_utc_timestamp(name, self.zone)
            for name in ("first_pickup_ts", "last_dropoff_ts")
        }
        report_df = with_report_columns(totals_df, rule, self.zone).withColumns(
            local_time_cols
        )
        return report_df.select(
            *passthrough_cols,
            report_line(report_df.select(*rule.columns).schema).alias("line_text"),
        )

    def write(self, totals_df: DataFrame, rule: ReportRule, output_dir: str) -> None:
        """Write a rule's window totals to its report file, overwriting any existing output."""
        write_report_file(
            self.lines(totals_df, rule), output_dir, rule.file_name, self.single_file
        )


DEFAULT_REPORT_CONFIG = ReportFiles()


def write_reports(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    reading: Reading = Reading.DOCUMENTED,
    strict: bool = False,
    reports: ReportFiles = DEFAULT_REPORT_CONFIG,
) -> None:
    """Read and parse trip files once and write both reports to `output_dir`, overwriting existing output.

    Invalid lines are written unchanged to the `quarantine` subdirectory. In strict mode they raise
    `InvalidLineError` instead, before any output is modified.
    """
    is_literal = Reading(reading) is Reading.LITERAL
    airport_rule = reports.airport_rule
    long_trip_rule = reports.long_trip_rule
    parsed_df = parse_report_input(read_lines(spark, input_path), reports.zone)

    with short_lived(spark):
        # Only literal mode reuses the trip-level rows, so this narrow projection is materialized only in that mode.
        parsed_df = materialize(parsed_df) if is_literal else parsed_df
        partial_aggs_df = materialize(
            compute_partial_aggregates(parsed_df, reports.rules)
        )
        invalid_df = extract_invalid_lines(partial_aggs_df)
        if strict:
            require_valid(invalid_df)
        write_lines(invalid_df, f"{output_dir}/{QUARANTINE_DIR}")

        if is_literal:
            long_trip_totals_df = fold_states(
                single_trip_states(parsed_df, long_trip_rule), long_trip_rule
            )
        else:
            long_trip_totals_df = merge_partial_aggregates(
                partial_aggs_df, long_trip_rule
            )
        reports.write(
            merge_partial_aggregates(partial_aggs_df, airport_rule),
            airport_rule,
            output_dir,
        )
        reports.write(long_trip_totals_df, long_trip_rule, output_dir)


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read both report files into `report_file` and `report_line` columns."""
    return read_report_files(
        spark, output_dir, [rule.file_name for rule in REPORT_RULES]
    )


def run_both_reports(
    spark: SparkSession,
    sf_dir: str,
    reading: Reading = Reading.DOCUMENTED,
    output: str | None = None,
) -> DataFrame:
    """Stage the landed lines as text files, run the job on them and return the lines of both reports."""
    output_dir = output or create_scratch_folder(spark, "reports")
    write_reports(spark, stage_lines_as_files(spark, sf_dir), output_dir, reading)
    return read_reports(spark, output_dir)


def run_both_reports_literal(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the job with the long-trip report in literal counting mode, to match previously published files."""
    return run_both_reports(spark, sf_dir, Reading.LITERAL, output)
