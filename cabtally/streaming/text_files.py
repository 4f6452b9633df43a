"""Streaming jobs that read trips from text files."""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabtally.functions.times import calendar_day
from cabtally.operators.joins import changed_keys_filter
from cabtally.operators.literal_count import fold_states, single_trip_states
from cabtally.operators.parsing import InvalidLineError, require_valid
from cabtally.operators.windows import TOTALS_SCHEMA, filter_by_time_range
from cabtally.plans.ingest.load import LoadedTrips, classify_lines
from cabtally.plans.reports.batch import Reading
from cabtally.plans.reports.file_job import (
    QUARANTINE_DIR,
    DEFAULT_REPORT_CONFIG,
    ReportFiles,
    read_reports,
)
from cabtally.plans.reports.tallies import (
    REPORT_INPUT_SCHEMA,
    compacted,
    parse_report_input,
    extract_invalid_lines,
    merge_partial_aggregates,
    compute_partial_aggregates,
    build_partial_aggregate_schema,
)
from cabtally.schema import VENDOR_WINDOW_KEY
from cabtally.sources.scratch import materialize, short_lived
from cabtally.sources.versioned import NO_VERSION, AppendTable, KeyedTable, SummedTable
from cabtally.streaming.job import BatchwiseJob, StreamJob
from cabtally.streaming.replay import replay_lines


@dataclass(frozen=True, kw_only=True)
class TextJob(StreamJob):
    """A streaming job over trip lines. Invalid lines are quarantined, or raise `InvalidLineError` in `strict` mode.

    A batch that fails this way commits no output. Once its files are fixed in place under the same names, the next
    run reprocesses them and continues from there.
    """

    strict: bool = False

    def run(self, **trigger: str | bool) -> None:
        try:
            super().run(**trigger)
        except StreamingQueryException as exc:
            # Spark propagates only the message of an exception raised inside a micro-batch.
            if match := re.search(
                rf"{InvalidLineError.__name__}: (.*?)(?: SQLSTATE|$)",
                str(exc),
                re.MULTILINE,
            ):
                raise InvalidLineError(match[1]) from exc
            raise


@dataclass(frozen=True, kw_only=True)
class StreamingLoad(TextJob):
    """Append lines exactly once: valid ones to a typed table partitioned by UTC pickup day, the rest to quarantine."""

    zone: str = "UTC"

    def writer(self) -> DataStreamWriter:
        outcomes = classify_lines(self.read_lines(), self.zone).withColumn(
            "pickup_day", calendar_day("pickup_ts")
        )
        if self.strict:
            error_expr = F.raise_error(
                F.format_string(f"{InvalidLineError.__name__}: '%s'", "line_text")
            )
            outcomes = outcomes.withColumn(
                "outcome", F.when(F.isnull("line_text"), "loaded").otherwise(error_expr)
            )
        writer = outcomes.writeStream.format("parquet").option("path", self.output_dir)
        return writer.partitionBy("outcome", "pickup_day")

    def loaded(self) -> LoadedTrips:
        """Return a reader for the typed table and the quarantined lines."""
        return LoadedTrips(self.spark, self.output_dir)

    def result(self) -> DataFrame:
        """Return the output's line counts and passenger totals by outcome and pickup day."""
        return (
            self.loaded()
            .outcomes()
            .groupBy("outcome", calendar_day("pickup_ts").alias("pickup_day"))
            .agg(
                F.count("*").alias("line_count"),
                F.sum("passenger_count").alias("passenger_total"),
            )
        )


@dataclass(frozen=True, kw_only=True)
class StreamingReportFiles(TextJob, BatchwiseJob):
    """The end-to-end report job as a stream. Files may arrive in any order, and late data is never dropped.

    Each batch is parsed once, and its partial aggregates and invalid lines are stored. `finish` merges the partial
    aggregates and writes both report files; it can be called again after more files arrive. For unbounded input,
    `publish_every_batch` publishes after each batch. Partial aggregates are compacted incrementally, so the cost of
    publishing scales with report size rather than with the number of batches.

    Counts in `Reading.LITERAL` are not additive: a new trip may raise or lower its window's count. That mode
    therefore also stores trip timestamps, and publishing recomputes the windows that received new trips.
    """

    reports: ReportFiles = DEFAULT_REPORT_CONFIG
    reading: Reading = Reading.DOCUMENTED
    publish_every_batch: bool = False

    def source(self) -> DataFrame:
        return parse_report_input(self.read_lines(), self.reports.zone)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.reading == Reading.LITERAL:
            self._trips.write(batch, batch_id)
            batch = self._trips.read_version(batch_id)
        partial_aggregates = compute_partial_aggregates(batch, self.reports.rules)
        if self.strict:
            partial_aggregates = materialize(partial_aggregates)
            require_valid(extract_invalid_lines(partial_aggregates))
        # Writing the partial aggregates commits the batch, so it must happen after validation.
        self.tallies.write(partial_aggregates, batch_id)
        if batch_id == 0:
            self.quarantine.start_over()
        self.quarantine.write(
            extract_invalid_lines(self.tallies.read_version(batch_id)), batch_id
        )
        if self.publish_every_batch:
            self.publish()

    def finish(self) -> None:
        self.catch_up()
        self.publish()

    def publish(self) -> None:
        """Write both report files from all lines processed so far, overwriting previous versions."""
        last_batch_id = self.tallies.latest_version()
        if last_batch_id == NO_VERSION:
            self.quarantine.start_over()
        totals = {
            rule: merge_partial_aggregates(self.tallies.read(last_batch_id), rule)
            for rule in self.reports.rules
        }
        if self.reading == Reading.LITERAL:
            totals[self.reports.long_trip_rule] = self._literal_totals(last_batch_id)
        for rule, rule_totals in totals.items():
            self.reports.write(rule_totals, rule, self.output_dir)

    def result(self) -> DataFrame:
        return read_reports(self.spark, self.output_dir)

    @property
    def quarantine(self) -> AppendTable:
        """The invalid lines, unchanged. Like the reports, it replaces what a stream with another checkpoint left."""
        return AppendTable(
            self.spark, f"{self.output_dir}/{QUARANTINE_DIR}", "line_text string"
        )

    @property
    def tallies(self) -> SummedTable:
        """The table of per-batch partial aggregates used to build the reports."""
        rules = self.reports.rules
        compact = partial(compacted, rules=rules)
        return SummedTable(
            self.spark,
            f"{self.checkpoint_dir}/tallies",
            build_partial_aggregate_schema(rules),
            compact,
        )

    @property
    def _trips(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.checkpoint_dir}/trips", REPORT_INPUT_SCHEMA
        )

    def _literal_totals(self, last_batch_id: int) -> DataFrame:
        rule = self.reports.long_trip_rule
        schema = f"{TOTALS_SCHEMA}, next_batch int"
        totals_table = KeyedTable(
            self.spark, f"{self.checkpoint_dir}/folded", schema, VENDOR_WINDOW_KEY
        )
        version = totals_table.latest_version()
        first_batch_id = (
            totals_table.read_version(version).agg(F.max("next_batch")).first()[0] or 0
        )
        if first_batch_id <= last_batch_id:
            with short_lived(self.spark):
                new_trips = self._trips.read_versions(first_batch_id, last_batch_id)
                states = single_trip_states(new_trips, rule)
                if first_batch_id > 0:
                    trips_in_range = filter_by_time_range(
                        self._trips.read(last_batch_id), new_trips, rule.window
                    )
                    states = materialize(
                        changed_keys_filter(states, VENDOR_WINDOW_KEY)(
                            single_trip_states(trips_in_range, rule)
                        )
                    )
                totals_table.write(
                    fold_states(states, rule).withColumn(
                        "next_batch", F.lit(last_batch_id + 1)
                    ),
                    version + 1,
                )
        return totals_table.read()


def stream_ingest_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw lines as a text file stream and summarize the resulting typed table and quarantine."""
    return replay_lines(spark, sf_dir, StreamingLoad)


def stream_both_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end report job on the raw lines as a text file stream and return the lines of both reports."""
    return replay_lines(spark, sf_dir, StreamingReportFiles)


def stream_both_reports_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end report job on a text file stream, using literal counting mode for the long-trip report."""
    return replay_lines(
        spark, sf_dir, partial(StreamingReportFiles, reading=Reading.LITERAL)
    )
