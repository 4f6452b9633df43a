"""Edge-case tests for the analysis jobs, using synthetic trips and hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from cabtally.catalog import discover_table_jobs
from tests.builders import as_line, at, line, collect_sorted_rows, trip, write_tables

JUNE_1 = date(2019, 6, 1)
JUNE_2 = date(2019, 6, 2)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
ZONES = [
    {"location_id": 1, "district": "Quay", "zone_kind": "airport"},
    {"location_id": 2, "district": "Hill", "zone_kind": "Airport"},
    {"location_id": 3},
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its sorted rows."""
    return lambda job, *columns, **tables: collect_sorted_rows(
        discover_table_jobs()[job](spark, write_tables(tmp_path, **tables)), *columns
    )


def party(passengers, pickup="00:05", **fields):
    return trip(pickup, passenger_count=passengers, **fields)


def route(origin, destination, pickup="00:05", minutes=30, **fields):
    return trip(
        pickup,
        minutes,
        pickup_location_id=origin,
        dropoff_location_id=destination,
        **fields,
    )


def messages(*trips):
    """Build feed messages from trips, received at 30-minute intervals starting at noon."""
    return [
        {"received_ts": at("12:00") + index * HOUR / 2, **row}
        for index, row in enumerate(trips)
    ]


def test_rollup_counts_distinct_hours_in_all_vendor_subtotal(run):
    trips = [
        party(2),
        party(6, "00:59:59", vendor_id=2),
        party(2, "2019-06-02 00:00"),
        party(1, "05:00"),
    ]
    assert run("airport_rollup", trips=trips) == [
        ("day", JUNE_1, None, 2, 8, 1, 1.0),
        ("day", JUNE_1, 1, 1, 2, 1, 0.25),
        ("day", JUNE_1, 2, 1, 6, 1, 0.75),
        ("day", JUNE_2, None, 1, 2, 1, 1.0),
        ("day", JUNE_2, 1, 1, 2, 1, 1.0),
        ("month", JUNE_1, None, 3, 10, 2, 1.0),
        ("month", JUNE_1, 1, 2, 4, 2, 0.4),
        ("month", JUNE_1, 2, 1, 6, 1, 0.6),
    ]


def test_top_vendors_breaks_ties_by_id_and_computes_share_over_all_vendors(run):
    trips = [
        party(passengers, vendor_id=vendor)
        for vendor, passengers in ((9, 4), (3, 2), (2, 2), (4, 2))
    ]
    assert run(
        "airport_top_vendors",
        "vendor_rank",
        "vendor_id",
        "passenger_share",
        trips=trips,
    ) == [
        (1, 9, 0.4),
        (2, 2, 0.2),
        (3, 3, 0.2),
    ]


def test_surge_exceeds_three_times_baseline_with_672_hour_lookback(run):
    surge_cases = {1: (1, 6), 2: (1, 7), 3: (672, 7), 4: (673, 7)}
    trips = [party(2, vendor_id=vendor) for vendor in surge_cases]
    trips += [
        party(count, at("00:05") + hours * HOUR, vendor_id=vendor)
        for vendor, (hours, count) in surge_cases.items()
    ]
    trips.append(party(14, "02:05", vendor_id=2))
    columns = ("vendor_id", "passenger_total", "baseline_hours", "baseline_mean")
    assert run("airport_surge_alarms", *columns, trips=trips) == [
        (2, 7, 1, 2.0),
        (2, 14, 2, 4.5),
        (3, 7, 1, 2.0),
    ]


def test_week_profile_interpolates_median_and_picks_earliest_peak(run):
    saturdays = [at("23:30") + timedelta(weeks=week) for week in (0, 1, 3, 4)]
    trips = [
        party(passengers, pickup) for passengers, pickup in zip((2, 8, 3, 8), saturdays)
    ]
    assert run("airport_week_profile", trips=trips) == [
        (1, 6, 23, 4, 21, 5.5, 8, at("2019-06-08 23:00"))
    ]


def test_rate_zone_agreement_requires_exact_zone_kind_and_rate_code(run):
    trips = [route(3, 1), route(2, None), route(99, 2, rate_code_id=1)]
    trips += [
        route(1, 1, rate_code_id=None, passenger_count=3),
        route(1, 2, rate_code_id=1, passenger_count=1),
    ]
    assert run("airport_rate_zone_agreement", trips=trips, city_zones=ZONES) == [
        (1, 1, 1, 2, 1, 3)
    ]


def test_overlap_labels_windows_by_report_membership(run):
    trips = [
        trip("00:00", 20, rate_code_id=1, vendor_id=vendor)
        for vendor in [1] * 4 + [2] * 5 + [3] * 4 + [4] * 4
    ]
    trips += [trip("00:59", 20), trip("02:59", 19), trip("01:00", 1, vendor_id=3)]
    assert run("airport_long_trip_overlap", trips=trips) == [
        (1, at("00:00"), 5, 2, 4, 1, "both"),
        (2, at("00:00"), 5, 0, 0, 0, "long_trip"),
        (3, at("00:00"), 4, 1, 2, 0, "airport"),
    ]


def test_rolling_three_hour_window_is_end_exclusive(run):
    trips = [trip("02:00", vendor_id=vendor) for vendor in (1, 2) * 4]
    trips += [trip(at("05:00") - TICK), trip("05:00", vendor_id=2)]
    assert run("long_trip_rolling_three_hours", trips=trips) == [
        (1, at("02:00"), 5, at("05:30") - TICK)
    ]


def test_streak_spans_midnight_and_ends_at_window_below_threshold(run):
    counts = {
        "21:00": 5,
        "2019-06-02 02:59": 6,
        "2019-06-02 03:00": 4,
        "2019-06-02 06:00": 5,
    }
    assert run(
        "long_trip_streaks",
        trips=[trip(pickup) for pickup, count in counts.items() for _ in range(count)],
    ) == [
        (1, at("21:00"), at("2019-06-02 03:00"), 2, 11, 6, at("2019-06-02 03:29")),
        (
            1,
            at("2019-06-02 06:00"),
            at("2019-06-02 09:00"),
            1,
            5,
            5,
            at("2019-06-02 06:30"),
        ),
    ]


def test_threshold_sweep_bounds_are_inclusive(run):
    rows = run(
        "long_trip_threshold_sweep",
        trips=[trip("00:59", 20)] * 3 + [trip("03:00", 10)] * 2,
    )
    assert len(rows) == 36
    assert {row[:3]: row[3:] for row in rows if row[3:] != (0, 0, 0)} == {
        **{
            (minutes, hours, 3): (1, 1, 3)
            for minutes in (10, 20)
            for hours in (1, 3, 6)
        },
        (10, 6, 3): (1, 1, 5),
        (10, 6, 5): (1, 1, 5),
    }


def test_literal_count_matches_documented_except_for_restarts_and_65_minute_trips(run):
    restart_trips = [
        trip(f"00:{minute:02}", 25, vendor_id=2)
        for minute in (0, 40, 41, 42, 43, 44, 45)
    ]
    trips = [*[trip()] * 5, *restart_trips, *[trip(minutes=65, vendor_id=3)] * 5]
    assert run(
        "long_trip_reading_diff",
        "vendor_id",
        "documented_count",
        "literal_count",
        "verdict",
        trips=trips,
    ) == [
        (1, 5, 5, "same"),
        (2, 7, 5, "differs"),
        (3, 5, 0, "missed"),
    ]


def test_trip_chains_allow_gaps_up_to_15_minutes_without_fallback_matching(run):
    competing_trips = [
        route(1, 2, "00:00", 30),
        route(1, 2, "00:00", 31),
        route(2, 3, "00:31", 9),
        route(2, 9, "00:35", 5),
    ]
    boundary_trips = [route(3, 4, "00:55", 5), route(4, 5, at("01:15") + TICK, 5)]
    columns = ("trip_id", "chain_id", "chain_position", "chain_length")
    assert run("trip_chains", *columns, trips=competing_trips + boundary_trips) == [
        (1, 1, 1, 1),
        (2, 2, 1, 3),
        (3, 2, 2, 3),
        (4, 4, 1, 1),
        (5, 2, 3, 3),
        (6, 6, 1, 1),
    ]


def test_peak_concurrency_counts_overnight_overlap_but_not_back_to_back_trips(run):
    trips = [
        trip("22:00", 60),
        trip("23:00", 120),
        trip("23:30", 0),
        *[trip("2019-06-02 00:10", 5)] * 2,
    ]
    assert run("peak_concurrent_trips", trips=trips) == [
        (1, JUNE_1, 2, 1, at("22:00")),
        (1, JUNE_2, 2, 3, at("2019-06-02 00:10")),
    ]


def test_trip_ending_on_hour_boundary_does_not_occupy_next_hour(run):
    trips = [
        trip("00:30", 90),
        trip("00:59:59.5", 1),
        trip("00:00", 24 * 60 + 0.01),
        trip("05:00", 0),
    ]
    assert run("occupied_time_by_hour", trips=trips) == [
        (1, at("00:00"), 2, 2, 1800.5),
        (1, at("01:00"), 2, 0, 3659.5),
    ]


def test_daily_revenue_rounds_half_cents_away_from_zero_using_stored_value(run):
    # In float32, 1.005 is stored as slightly less than 1.005, while multiples of 0.125 are exact.
    null_fields = {"payment_type": None, "dropoff_ts": None}
    trips = [
        trip(fare_amount=0.125, tip_amount=-0.375, total_amount=1.005, **null_fields),
        trip(
            fare_amount=1e9,
            tip_amount=math.nan,
            total_amount=2.5,
            rate_code_id=1,
            **null_fields,
        ),
    ]
    assert run("vendor_daily_takings", trips=trips) == [
        (1, JUNE_1, None, 2, 13, -38, 350, 100)
    ]


def test_duration_percentiles_use_nearest_rank(run):
    trips = [
        route(1, 2, minutes=minutes) for minutes in (*range(1, 9), 19.999, 20, 0)
    ] + [route(2, 1, minutes=0.01)]
    assert run("route_duration_percentiles", trips=trips) == [
        (1, 2, 10, 300, 1199, 1200, 0.1),
        (2, 1, 1, 0, 0, 0, 0.0),
    ]


def test_slow_trip_exceeds_three_times_lower_median(run):
    trips = [route(1, 2, minutes=minutes) for minutes in (1, 10, 30, 30.02)]
    trips += [route(2, 1, minutes=minutes) for minutes in (1, 1, 19)] + [
        route(3, 3, minutes=500)
    ]
    assert run("slow_long_trips", trips=trips) == [(4, 1, 1, 2, 1801, 4, 600)]


def test_district_flows_group_unknown_and_unmapped_zones_under_null(run):
    trips = [
        route(1, 3, minutes=20),
        route(1, 99, minutes=19),
        route(1, None, passenger_count=1),
        route(2, 1),
    ]
    assert run("district_flows", trips=trips, city_zones=ZONES) == [
        (JUNE_1, "Hill", "Quay", 1, 1, 2),
        (JUNE_1, "Quay", None, 3, 2, 4),
    ]


def test_frequent_routes_include_support_of_1_in_5000_and_exclude_below_1_in_10000(run):
    trips = (
        [route(1, 2)] * 14_996
        + [route(2, 1, minutes=20)] * 3
        + [route(3, 3), *[route(3, 3, minutes=19)] * 9]
    )
    assert run("approx_frequent_long_routes", trips=trips) == [
        (1, 1, 2, 14_996, 15_000),
        (1, 2, 1, 3, 15_000),
    ]


def test_source_trips_include_only_contributors_to_reported_rows(run):
    trips = [
        party(3),
        party(2, minutes=19),
        *[party(1, minutes=20)] * 4,
        *[party(1, "03:00")] * 4,
    ]
    assert run(
        "report_source_trips",
        "report_name",
        "trip_id",
        "contribution",
        "report_total",
        trips=trips,
    ) == [
        ("airport", 1, 3, 5),
        ("airport", 2, 2, 5),
        *[("long_trip", trip_id, 1, 5) for trip_id in (1, 3, 4, 5, 6)],
    ]


def test_vendor_activity_sums_raw_passenger_counts_and_rolls_up_hourly_windows(run):
    trips = [
        party(None, "00:59", minutes=20),
        party(-1, "01:00", minutes=-5),
        party(4, "01:10", minutes=5),
    ]
    assert run("vendor_window_activity", trips=trips) == [
        (1, 1, at("00:00"), at("01:00"), 1, 0, at("00:59"), at("01:19"), 0, 1),
        (1, 1, at("01:00"), at("02:00"), 2, 3, at("01:00"), at("01:15"), 1, 0),
        (3, 1, at("00:00"), at("03:00"), 3, 3, at("00:59"), at("01:19"), 1, 1),
    ]


def test_charges_are_rounded_individually_before_comparison_with_total(run):
    # The default trip's charges sum to its total of 71.50. Two 0.125 increases add 25 cents, or 26 if rounded first.
    trips = [
        trip(),
        trip(extra=0.125, tip_amount=10.125, total_amount=71.75),
        trip(extra=math.nan, total_amount=1),
    ]
    assert run("fare_total_mismatches", trips=trips) == [(2, 1, 7176, 7175, -1)]


def test_quality_report_counts_every_failed_check_and_accepts_boundary_values(run):
    trips = [
        route(1, 3, minutes=360, passenger_count=9, store_and_fwd_flag="Y"),
        route(1, 3, minutes=360.01, passenger_count=10, trip_distance=math.inf),
        route(1, 99, minutes=0, passenger_count=0, store_and_fwd_flag="n"),
        route(None, 1, dropoff_ts=None, passenger_count=None, trip_distance=0),
    ]
    assert run("trip_quality_by_vendor", trips=trips, city_zones=ZONES) == [
        (1, 4, 1, 1, 1, 1, 2, 2, 1, 2, 1)
    ]


def test_field_profile_validates_each_field_independently(run):
    # All lines but the first are deliberately malformed.
    lines_by_file = {
        "a.csv": [line(), "", "x,", line(vendor_id=2**31, store_and_fwd_flag="")],
        "b.csv": [" 1"],
    }
    lines = [
        {"file_name": name, "line_text": text}
        for name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    profile = run("line_field_profile", trip_lines=lines)
    assert [profile[position] for position in (0, 1, 6, 17)] == [
        (0, "vendor_id", 0, 1, 1, 3, 2),
        (1, "pickup_ts", 2, 1, 2, 0, 0),
        (6, "store_and_fwd_flag", 3, 1, 1, 0, 0),
        (17, "congestion_surcharge", 3, 0, 2, 0, 0),
    ]


def test_line_is_late_once_watermark_reaches_window_end(run):
    pickups = ("02:00", "02:00", "01:59", "03:00", "02:59:59", "03:30", "03:10")
    lines = [
        {"file_name": "a.csv", "line_text": as_line(trip(pickup))} for pickup in pickups
    ]
    lines.append({"file_name": "b.csv", "line_text": line()})
    assert run("pickup_order_audit", trip_lines=lines) == [
        ("a.csv", 7, 3, 1_200_000, 2, 1),
        ("b.csv", 1, 0, 0, 0, 0),
    ]


def test_sliding_windows_start_every_30_minutes_and_are_end_exclusive(run):
    feed = messages(trip("03:00", 20), *[trip("01:00")] * 4, trip("02:00", 19))
    assert run("stream_long_trip_sliding", trip_feed=feed) == [
        (1, at("00:30"), at("03:30"), 5, at("01:00"), at("03:20")),
        (1, at("01:00"), at("04:00"), 5, at("01:00"), at("03:20")),
    ]


def test_streaming_district_totals_include_late_trips_and_group_unknown_zones(run):
    feed = messages(
        route(1, 3),
        route(1, 2, "01:00"),
        route(1, 99, vendor_id=2, passenger_count=3),
        party(1),
    )
    assert run("stream_airport_by_district", trip_feed=feed, city_zones=ZONES) == [
        (at("00:00"), "Quay", None, 2, 5),
        (at("01:00"), "Quay", "Hill", 1, 2),
    ]


def test_watermark_lags_latest_pickup_per_report_by_one_millisecond(run):
    feed = messages(trip("02:00"), party(1, "03:00"), trip("01:00"))
    assert run("stream_watermark", trip_feed=feed) == [
        ("airport", at("12:00"), at("01:59:59.999")),
        ("airport", at("13:00"), at("01:59:59.999")),
        ("long_trip", at("12:00"), at("02:59:59.999")),
        ("long_trip", at("13:00"), at("02:59:59.999")),
    ]


def test_event_time_is_pickup_time_regardless_of_duration_or_arrival_delay(run):
    feed = messages(trip(at("03:00") - TICK, 600), trip("03:00"), trip(dropoff_ts=None))
    assert run("stream_event_time", trip_feed=feed) == [
        (1, 1, at("03:00") - TICK, at("02:00"), at("00:00")),
        (2, 1, at("03:00"), at("03:00"), at("03:00")),
    ]
