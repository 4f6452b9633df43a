"""Test streaming output per micro-batch and recovery from restarts and crashes."""

import os
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabtally.__main__ import main
from cabtally.plans.quality.delays import watermark_delay_sweep
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE
from cabtally.sql_statements import load_sql
from cabtally.streaming.alerts import EarlyAlerts, VendorSilences
from cabtally.streaming.arrival_order import ArrivalOrderReport
from cabtally.streaming.cleaning import ReversalMatches
from cabtally.streaming.clock_guard import GuardedReports
from cabtally.streaming.late_trips import DroppedTotals, LateTrips, stream_drop_late
from cabtally.streaming.live_tables import AirportWaves
from cabtally.streaming.text_files import StreamingLoad, StreamingReportFiles
from cabtally.streaming.watermarked import WatermarkedReport, stream_airport_with_grace
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    line,
    collect_sorted_rows,
    trip,
)
from tests.comparison import connect
from tests.failures import crashing_write


class FeedHarness:
    """Wrap a streaming job and simulate the upstream hub by writing its input files."""

    def __init__(self, spark, base_dir, make_job, **options):
        self.job = make_job(
            spark,
            f"{base_dir}/in",
            f"{base_dir}/out",
            f"{base_dir}/progress",
            state_partitions=2,
            **options,
        )
        self.inbox = Path(self.job.input_dir)
        self.inbox.mkdir()
        self.file_count = 0

    def put(self, table):
        self.file_count += 1
        path = self.inbox / f"{self.file_count}.parquet"
        pq.write_table(table, path)
        os.utime(path, (self.file_count, self.file_count))

    def send(self, *trips):
        """Write trips with the given arrival order, then restart the job to process all pending input."""
        defaults = {"received_ts": at("12:00") + timedelta(minutes=self.file_count)}
        messages = [
            {"message_id": 10 * self.file_count + index, **defaults, **row}
            for index, row in enumerate(trips)
        ]
        self.put(make_arrow_table("trip_feed", reversed(messages)))
        self.job.catch_up()

    def published(self, *columns):
        return collect_sorted_rows(self.job.result(), *columns)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(FeedHarness, spark, tmp_path)


def test_emits_window_on_close_and_evaluates_lateness_per_message(feed, own_scratch):
    stream = feed(ArrivalOrderReport, rule=AIRPORT_RULE)
    stream.send(
        trip("00:30"), trip("05:00", rate_code_id=1), trip("00:10", passenger_count=3)
    )
    assert stream.published() == []

    stream.send(
        trip("00:20", passenger_count=4),
        trip("01:00"),
        trip("00:40", passenger_count=50),
    )
    assert stream.published("first_pickup_ts", "passenger_total") == [(at("00:10"), 9)]
    assert list(own_scratch.iterdir()) == []

    stream.job.finish()
    assert stream.published("first_pickup_ts", "passenger_total") == [
        (at("00:10"), 9),
        (at("01:00"), 2),
    ]
    with pytest.raises(RuntimeError, match="finished"):
        stream.job.catch_up()


def test_watermark_closes_window_and_evicts_state_after_grace_period(spark, feed):
    stream = feed(WatermarkedReport, rule=AIRPORT_RULE, grace=timedelta(minutes=30))
    stream.send(trip("00:10"), trip("01:29:59"))
    assert stream.published() == []

    stream.send(trip("00:20", passenger_count=3), trip("01:30"))
    assert stream.published("window_start", "passenger_total") == [(at("00:00"), 5)]
    assert spark.read.format("statestore").load(stream.job.checkpoint_dir).count() == 1

    stream.send(trip("00:30", passenger_count=50))
    stream.job.finish()
    assert stream.published("window_start", "passenger_total") == [
        (at("00:00"), 5),
        (at("01:00"), 4),
    ]


@pytest.mark.parametrize("make_job", [WatermarkedReport, ArrivalOrderReport])
def test_finish_is_idempotent_and_later_input_is_rejected(feed, make_job):
    stream = feed(make_job, rule=AIRPORT_RULE)
    stream.send(trip("00:10"))
    stream.job.finish()
    stream.job.finish()
    with pytest.raises(RuntimeError, match="has been finished"):
        stream.send(trip("09:10"))
    with pytest.raises(RuntimeError, match="do not count"):
        stream.job.finish()
    assert stream.published("first_pickup_ts") == [(at("00:10"),)]


@pytest.mark.parametrize(
    "make_job",
    [
        partial(ArrivalOrderReport, rule=AIRPORT_RULE),
        DroppedTotals,
        EarlyAlerts,
        VendorSilences,
        ReversalMatches,
    ],
    ids=["report", "dropped", "alerts", "silences", "reversals"],
)
def test_out_of_order_batch_raises_arrival_order_error(feed, make_job):
    stream = feed(make_job)
    stream.send(trip("01:10", received_ts=at("05:00")))
    with pytest.raises(StreamingQueryException, match="ArrivalOrderError"):
        stream.send(trip("00:10", received_ts=at("04:59:59")))
    assert stream.job.table.latest_version() == 0


def test_clock_guard_quarantines_future_trip_without_closing_windows_despite_crash(
    feed,
):
    stream = feed(GuardedReports)
    future_trip = trip("12:00:00.001", vendor_id=9, tip_amount=3.5)
    stream.send(trip("00:10"), future_trip, *[trip("00:20")] * 3)
    with crashing_write("out/long_trip"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        stream.send(trip("00:30"), trip("12:01", vendor_id=8), trip("00:40"))
    stream.job.finish()
    stream.job.finish()
    assert stream.published(
        "output_name", "vendor_id", "window_start", "output_total"
    ) == [
        ("airport", 1, at("00:00"), 10),
        ("airport", 8, at("12:00"), 2),
        ("long_trip", 1, at("00:00"), 5),
        ("quarantine", 9, at("12:00"), 1),
    ]
    assert collect_sorted_rows(stream.job.table.read()) == [
        (1, at("12:00"), *future_trip.values())
    ]


def test_dropped_rows_include_duplicates_and_short_trips_but_shortfall_counts_only_qualifying_trips(
    feed,
):
    stream = feed(DroppedTotals)
    stream.send(*[trip("00:10", rate_code_id=1)] * 4, trip("03:00", 1))
    late_trip = trip("00:20", passenger_count=3, message_id=10)
    stream.send(
        late_trip,
        late_trip,
        trip("00:30", 1, rate_code_id=1),
        trip("00:30", rate_code_id=1, vendor_id=2),
    )
    assert stream.published() == [
        ("airport", 1, at("01:00"), 2, 6, 6, True),
        ("long_trip", 1, at("03:00"), 3, 2, 6, True),
        ("long_trip", 2, at("03:00"), 1, 1, 1, False),
    ]


def test_dropped_row_totals_match_watermark_sweep_at_zero_delay(spark, small_dir):
    dropped_df = (
        stream_drop_late(spark, small_dir).groupBy("report_name").sum("dropped_rows")
    )
    zero_delay_df = watermark_delay_sweep(spark, small_dir).where("delay_minutes = 0")
    assert collect_sorted_rows(dropped_df) == collect_sorted_rows(
        zero_delay_df, "report_name", "dropped_rows"
    )


def test_short_trip_closes_long_trip_window(feed):
    stream = feed(WatermarkedReport, rule=LONG_TRIP_RULE)
    stream.send(*[trip()] * 5, trip("03:00", 1))
    assert stream.published("trip_count") == [(5,)]


def test_hourly_totals_with_grace_period_lie_between_on_time_and_complete_totals(
    spark, awkward_dir
):
    is_on_time = (
        "newest_pickup_ts IS NULL OR newest_pickup_ts < window_end + INTERVAL 60 MINUTE"
    )
    bounds_query = f"""
        SELECT vendor_id, hour_start, coalesce(sum(passenger_count) FILTER ({is_on_time}), 0), sum(passenger_count)
        FROM ({load_sql("seen_messages")}) WHERE report_name = 'airport' GROUP BY ALL"""
    actual = collect_sorted_rows(
        stream_airport_with_grace(spark, awkward_dir),
        "vendor_id",
        "window_start",
        "passenger_total",
    )
    totals = {
        (vendor, hour.replace(tzinfo=None)): total for vendor, hour, total in actual
    }
    assert len(totals) == len(actual)
    for vendor, hour, lower_bound, upper_bound in (
        connect(awkward_dir).execute(bounds_query).fetchall()
    ):
        assert lower_bound <= totals.pop((vendor, hour), 0) <= upper_bound
    assert not totals


def test_alert_fires_only_once_on_fifth_long_trip(feed):
    stream = feed(EarlyAlerts)
    stream.send(*[trip()] * 4, trip(minutes=5))
    assert stream.published() == []
    stream.send(trip("00:04"), trip("00:01"))
    stream.send(*[trip()] * 5)
    assert stream.published("alert_message_id", "first_pickup_ts") == [
        (10, at("00:04"))
    ]


def test_late_trip_merges_two_session_windows(feed):
    stream = feed(AirportWaves)
    stream.send(trip("00:10"), trip("00:40"))
    assert stream.published("trip_count") == [(1,), (1,)]
    stream.send(trip("00:25"), trip("00:01"))
    assert stream.published("first_pickup_ts", "last_pickup_ts", "trip_count") == [
        (at("00:01"), at("00:40"), 4)
    ]


def test_new_batch_merges_only_with_nearby_sessions_after_many_batches(spark, feed):
    job = feed(AirportWaves).job
    for batch_id in range(40):
        pickup = at("00:05") + timedelta(hours=batch_id)
        session_df = spark.sql(
            "SELECT 1, :pickup, :pickup, :pickup, 1L, 2L", {"pickup": pickup}
        ).toDF(*job.table.columns)
        job.table.write(session_df, batch_id)
    batch_df = make_df(spark, [trip("07:20"), trip("2019-06-02 13:50")])
    new_sessions_df = batch_df.selectExpr(
        "vendor_id", "pickup_ts AS first_pickup_ts", "pickup_ts AS last_pickup_ts"
    )
    assert collect_sorted_rows(job.waves_near(new_sessions_df), "first_pickup_ts") == [
        (at("07:05"),),
        (at("2019-06-02 14:05"),),
    ]

    job.process(batch_df, 40)
    assert job.table.read_version(40).count() == 3
    assert collect_sorted_rows(job.result().groupBy("trip_count").count()) == [
        (1, 38),
        (2, 2),
    ]


def test_inactivity_is_recorded_before_vendor_resumes(feed):
    stream = feed(VendorSilences)
    stream.send(
        trip(received_ts=at("01:00")), trip(vendor_id=2, received_ts=at("04:00"))
    )
    assert stream.published() == []
    stream.send(trip(vendor_id=2, received_ts=at("04:00:01")))
    assert stream.published() == [(1, at("01:00"), None)]
    stream.send(trip(received_ts=at("05:00")))
    assert stream.published() == [(1, at("01:00"), at("05:00"))]


def test_reversal_matches_charge_arriving_at_most_one_day_later(feed):
    stream = feed(ReversalMatches)
    stream.send(
        *[trip(total_amount=amount, received_ts=at("01:00")) for amount in (-5, -6)]
    )
    stream.send(trip(total_amount=5, received_ts=at("2019-06-02 01:00")))
    assert stream.published("reversal_message_id", "charge_message_id") == [(0, 10)]
    stream.send(trip(total_amount=6, received_ts=at("2019-06-02 01:00:01")))
    assert stream.published("reversal_message_id", "charge_message_id") == [
        (0, 10),
        (1, None),
    ]


def test_payments_outside_matching_window_are_not_reread(feed):
    stream = feed(ReversalMatches)
    stream.send(trip(total_amount=5, received_ts=at("01:00")))
    stream.send(trip(total_amount=5, received_ts=at("2019-06-03 01:00")))
    # Corrupt the first batch's payment log so that any attempt to read it fails.
    (log_file,) = Path(stream.job.checkpoint_dir, "payments/version=0").glob("part-*")
    log_file.write_text("no longer Parquet")
    stream.send(trip(total_amount=-5, received_ts=at("2019-06-03 02:00")))
    assert stream.published("reversal_message_id", "charge_message_id") == [(20, 10)]


@pytest.mark.parametrize("first_amount", [5, -5])
def test_match_is_written_once_when_second_message_is_redelivered(feed, first_amount):
    stream = feed(ReversalMatches)
    second_message = trip(
        total_amount=-first_amount, message_id=7, received_ts=at("12:00")
    )
    stream.send(trip(total_amount=first_amount), second_message)
    stream.send(second_message)
    stream.job.finish()
    assert stream.job.result().count() == 1


def test_each_reversal_charge_pair_is_emitted_once_despite_duplicates(feed):
    def make_duplicates(message_id, amount):
        return [trip(message_id=message_id, total_amount=amount)] * 50

    stream = feed(ReversalMatches)
    stream.send(*make_duplicates(1, 5), *make_duplicates(2, -5))
    stream.send(*make_duplicates(3, 5), *make_duplicates(4, -5))
    assert stream.published("reversal_message_id", "charge_message_id") == [
        (2, 1),
        (2, 3),
        (4, 1),
        (4, 3),
    ]


def test_late_message_redelivered_in_next_batch_is_deduplicated(feed):
    stream = feed(LateTrips)
    late_trip = trip("00:10", message_id=7, received_ts=at("12:00"))
    stream.send(trip("01:00"), late_trip)
    stream.send(late_trip)
    assert stream.published("report_name", "message_id") == [("airport", 7)]


def test_new_checkpoint_cannot_overwrite_table_from_another_checkpoint(feed, tmp_path):
    stream = feed(AirportWaves)
    stream.send(trip())
    with pytest.raises(FileExistsError, match="another checkpoint"):
        replace(stream.job, checkpoint_dir=f"{tmp_path}/other").catch_up()
    assert stream.published("trip_count") == [(1,)]


def test_report_files_update_every_batch_without_double_counting_after_crash(feed):
    stream = feed(StreamingReportFiles, publish_every_batch=True)
    report_path = Path(stream.job.output_dir, "jfkTrips.csv")
    (stream.inbox / "a.csv").write_text(line())
    stream.job.catch_up()
    assert report_path.read_text().endswith(",2)\n")

    # The second line is deliberately malformed.
    (stream.inbox / "b.csv").write_text(f"{line()}\njunk")
    with crashing_write("quarantine"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        stream.job.catch_up()
    stream.job.catch_up()
    assert report_path.read_text().endswith(",4)\n")
    assert collect_sorted_rows(stream.job.quarantine.read()) == [("junk",)]


def test_streaming_cli_commands_process_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for file_name in ("a.csv", "b (copy).csv"):
        # The second line of each file is deliberately malformed.
        (input_dir / file_name).write_text(f"{line()}\njunk\n")
        for command in ("stream-load", "stream-reports"):
            path_args = [
                "--output",
                f"{tmp_path}/{command}",
                "--checkpoint",
                f"{tmp_path}/{command}-progress",
            ]
            assert main([command, "--input", str(input_dir), *path_args], spark) == 0

    report_text = (tmp_path / "stream-reports/jfkTrips.csv").read_text()
    assert report_text == "(1,2019-06-01 00:05:00.0,2019-06-01 00:50:00.0,4)\n"
    loaded = StreamingLoad(
        spark,
        str(input_dir),
        f"{tmp_path}/stream-load",
        f"{tmp_path}/stream-load-progress",
    ).loaded()
    assert (loaded.trips().count(), collect_sorted_rows(loaded.quarantine())) == (
        2,
        [("junk",), ("junk",)],
    )
    assert (tmp_path / "stream-load/outcome=loaded/pickup_day=2019-06-01").is_dir()
