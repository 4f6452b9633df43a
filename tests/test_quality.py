"""Test late data and double counting on synthetic trips with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from cabtally.plans.quality.delays import (
    get_late_trip_corrections,
    find_premature_window_closures,
    compute_delays_by_vendor,
    count_late_drops_by_delay,
)
from cabtally.plans.quality.double_counts import (
    find_file_overlaps,
    compute_net_airport_passengers,
)
from cabtally.rules import AIRPORT_RULE, LONG_TRIP_RULE
from tests.builders import at, make_df, line, collect_sorted_rows, trip


@pytest.fixture
def feed(spark):
    """Return one message per minute from 02:00. The third has a clock one day ahead, which closes the others' windows."""
    future_trip = trip("2019-06-02 00:30", vendor_id=9)
    trips = [
        trip("00:10"),
        trip("00:20"),
        future_trip,
        trip("00:30"),
        trip("01:10"),
        trip("01:20"),
    ]
    arrivals = [at("02:00") + timedelta(minutes=i) for i in range(len(trips))]
    return make_df(
        spark,
        [{**row, "received_ts": arrival} for row, arrival in zip(trips, arrivals)],
        "trip_feed",
    )


def test_dropped_trips_are_attributed_to_clock_skewed_message(feed):
    closures = find_premature_window_closures(feed, AIRPORT_RULE)
    assert collect_sorted_rows(
        closures, "message_id", "vendor_id", "windows_cut_short", "dropped_rows"
    ) == [(3, 9, 2, 3)]


def test_corrections_update_published_rows_and_insert_missing_rows(feed):
    columns = ("window_start", "published_total", "corrected_total")
    assert collect_sorted_rows(
        get_late_trip_corrections(feed, AIRPORT_RULE), *columns
    ) == [(at("00:00"), 4, 6), (at("01:00"), None, 4)]
    assert collect_sorted_rows(
        get_late_trip_corrections(feed, LONG_TRIP_RULE), *columns
    ) == [(at("00:00"), None, 5)]


def test_delay_prevents_drops_only_if_watermark_stays_before_window_end(feed):
    boundary_minutes = 22 * 60 + 30
    drop_counts = count_late_drops_by_delay(
        feed,
        AIRPORT_RULE,
        [boundary_minutes, boundary_minutes + 1, boundary_minutes + 61],
    )
    assert [
        dropped
        for _, dropped in collect_sorted_rows(
            drop_counts, "delay_minutes", "dropped_rows"
        )
    ] == [3, 1, 0]


def test_vendor_delays_report_future_dated_messages(feed):
    delays = collect_sorted_rows(
        compute_delays_by_vendor(feed),
        "vendor_id",
        "p50_minutes",
        "max_minutes",
        "early_count",
    )
    assert delays == [(1, 93, 110, 0), (9, -1348, -1348, 1)]


def test_message_received_under_a_minute_before_pickup_counts_as_early(spark):
    arrivals = ("00:59:15", "01:00:00", "01:00:45")
    feed = make_df(
        spark,
        [trip("01:00", received_ts=at(arrival)) for arrival in arrivals],
        "trip_feed",
    )
    assert collect_sorted_rows(
        compute_delays_by_vendor(feed), "max_minutes", "early_count"
    ) == [(0, 1)]


def test_net_passengers_exclude_duplicates_reversals_and_reversed_charges(spark):
    duplicates = [trip("00:01", passenger_count=2, total_amount=math.nan)] * 3
    reversal_pair = [
        trip("00:02", passenger_count=10, total_amount=amount) for amount in (50, -50)
    ]
    unmatched_reversal = [trip("00:03", passenger_count=100, total_amount=-50)]
    null_total = [trip("00:04", passenger_count=1000, total_amount=None)]
    result = compute_net_airport_passengers(
        make_df(spark, duplicates + reversal_pair + unmatched_reversal + null_total)
    )
    assert collect_sorted_rows(result) == [(1, at("00:00"), 1126, 4, 120, 1002)]


def test_file_overlaps_attribute_duplicates_to_first_file_and_ignore_invalid_lines(
    spark,
):
    raw_lines = [
        *[("b.csv", text) for text in ("header", line(), line(), line(vendor_id=2))],
        *[
            ("a.csv", text)
            for text in ("header", line(), line(vendor_id=2), line(vendor_id=3))
        ],
        *[("c.csv", text) for text in (line(vendor_id=3), line())],
    ]
    lines = make_df(
        spark,
        [{"file_name": name, "line_text": text} for name, text in raw_lines],
        "trip_lines",
    )
    assert collect_sorted_rows(find_file_overlaps(lines)) == [
        ("a.csv", "b.csv", 2, 6, 7, 3, 2 / 3),
        ("c.csv", "a.csv", 1, 9, 9, 2, 0.5),
        ("c.csv", "b.csv", 1, 10, 10, 2, 0.5),
    ]
