"""Test both reports against hand-computed expected rows. All trips and malformed lines are synthetic."""

from datetime import date, timedelta

import pytest

from cabtally.__main__ import main
from cabtally.operators.parsing import InvalidLineError
from cabtally.plans.reports import tallies
from cabtally.plans.reports.audit import compute_trip_durations
from cabtally.plans.reports.batch import Reading, airport, airport_report, long_trips
from cabtally.plans.reports.file_job import ReportFiles, read_reports, write_reports
from cabtally.rules import AirportRule, LongTripRule
from tests.builders import (
    as_line,
    at,
    make_df,
    line,
    collect_sorted_rows,
    trip,
    write_tables,
)

AIRPORT_TRIPS = [
    trip("00:05", 45),
    trip("00:10", 30, vendor_id=2, passenger_count=4),
    trip("00:15", 90, passenger_count=3),
    trip("00:20", 130, passenger_count=1),
    trip("00:25", 135, passenger_count=5, rate_code_id=1),
    trip("00:59:59", 20),
    trip("01:00", 30, passenger_count=6),
    trip("23:50:00.250", 45, vendor_id=2),
]
AIRPORT_LINES = [
    "(1,2019-06-01 00:05:00.0,2019-06-01 01:45:00.0,7)",
    "(1,2019-06-01 01:00:00.0,2019-06-01 01:30:00.0,6)",
    "(2,2019-06-01 00:10:00.0,2019-06-01 00:40:00.0,4)",
    "(2,2019-06-01 23:50:00.25,2019-06-02 00:35:00.25,2)",
]

# Maps vendor ID to (pickup time in minutes after midnight, duration in minutes) pairs.
LONG_TRIP_CASES = {
    1: [(0, 20), (1, 20), (2, 20), (3, 20), (4, 20), (10, 19.99)],
    2: [(0, 20), (1, 20), (2, 20), (3, 20), (4, 19.99)],
    3: [(0, 65), (1, 65), (2, 65), (3, 65), (4, 65)],
    4: [(0, 25), (40, 25), (45, 25), (50, 25), (55, 25)],
    5: [(0, 25), (1, 25), (2, 25), (3, 25), (40, 25)],
    6: [(0, 25), (1, 25), (2, 25), (3, 25), (40, 25), (50, 5)],
    7: [(177, 30), (178, 30), (179, 30), (180, 30), (181, 30)],
    8: [(0, 25), (40, 25), (41, 25), (42, 25), (43, 25), (44, 25), (45, 25)],
    9: [(1420, 30), (1421, 30), (1422, 30), (1423, 30), (1424, 30), (1430, -30)],
}
LONG_TRIPS = [
    trip(
        at("00:00") + timedelta(minutes=pickup_offset),
        minutes,
        vendor_id=vendor,
        rate_code_id=1,
    )
    for vendor, cases in LONG_TRIP_CASES.items()
    for pickup_offset, minutes in reversed(cases)
]
LONG_TRIP_LINES = {
    Reading.DOCUMENTED: [
        "(1,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 00:24:00.0)",
        "(3,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 01:09:00.0)",
        "(4,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 01:20:00.0)",
        "(5,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 01:05:00.0)",
        "(6,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 01:05:00.0)",
        "(8,2019-06-01,7,2019-06-01 00:00:00.0,2019-06-01 01:10:00.0)",
        "(9,2019-06-01,5,2019-06-01 23:40:00.0,2019-06-02 00:14:00.0)",
    ],
    Reading.LITERAL: [
        "(1,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 00:24:00.0)",
        "(5,2019-06-01,5,2019-06-01 00:00:00.0,2019-06-01 01:05:00.0)",
        "(8,2019-06-01,5,2019-06-01 00:41:00.0,2019-06-01 01:10:00.0)",
        "(9,2019-06-01,5,2019-06-01 23:40:00.0,2019-06-02 00:14:00.0)",
    ],
}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def write_input_file(input_dir, trips, *extra_lines):
    path = input_dir / "rides (1).csv"
    path.write_text("\n".join([*map(as_line, trips), *extra_lines]) + "\n")
    return str(path)


def read_sorted_lines(path):
    part_files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return sorted(
        text for part_file in part_files for text in part_file.read_text().splitlines()
    )


@pytest.mark.parametrize("reading", Reading)
def test_writes_long_trip_report(spark, tmp_path, out, reading):
    write_reports(
        spark, write_input_file(tmp_path, LONG_TRIPS), str(out), reading, strict=True
    )
    assert read_sorted_lines(out / "largeTrips.csv") == LONG_TRIP_LINES[reading]


def test_writes_airport_report_and_quarantines_invalid_lines(spark, tmp_path, out):
    write_reports(
        spark,
        write_input_file(tmp_path, AIRPORT_TRIPS, "", line(fare_amount="abc")),
        str(out),
    )
    assert read_sorted_lines(out / "jfkTrips.csv") == AIRPORT_LINES
    assert read_sorted_lines(out / "quarantine") == ["", line(fare_amount="abc")]
    assert sorted(path.name for path in out.glob("[!.]*")) == [
        "jfkTrips.csv",
        "largeTrips.csv",
        "quarantine",
    ]


def test_quarantine_preserves_duplicate_invalid_lines(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(tallies, "COPIES_PER_RUN", 3)
    invalid_lines = [""] * 7 + [line(vendor_id=2**31)] * 3 + ["junk"]
    write_reports(
        spark, write_input_file(tmp_path, AIRPORT_TRIPS, *invalid_lines), str(out)
    )
    assert read_sorted_lines(out / "quarantine") == invalid_lines
    assert read_sorted_lines(out / "jfkTrips.csv") == AIRPORT_LINES


def test_supports_unaligned_report_windows(spark, tmp_path, out):
    # Windows are epoch-aligned: on this date, 40-minute ones start at 00:00 and 00:40, 50-minute at 00:30 and 01:20.
    trips = [
        trip(pickup, 10)
        for pickup in ("00:10", "00:20", "00:35", "00:45", "00:55", "01:30")
    ]
    rule_args = [
        "--airport-window",
        "40",
        "--long-trip-window",
        "50",
        "--min-minutes",
        "10",
        "--min-trips",
        "2",
    ]
    assert (
        main(
            [
                "reports",
                "--input",
                write_input_file(tmp_path, trips),
                "--output",
                str(out),
                *rule_args,
            ],
            spark,
        )
        == 0
    )
    assert [
        text.rpartition(",")[2] for text in read_sorted_lines(out / "jfkTrips.csv")
    ] == ["6)", "4)", "2)"]
    assert read_sorted_lines(out / "largeTrips.csv") == [
        "(1,2019-06-01,2,2019-06-01 00:10:00.0,2019-06-01 00:30:00.0)",
        "(1,2019-06-01,3,2019-06-01 00:35:00.0,2019-06-01 01:05:00.0)",
    ]


def test_empty_report_overwrites_previous_report_and_preserves_other_files(
    spark, tmp_path, out
):
    out.mkdir()
    (out / "jfkTrips.csv").write_text("earlier\n")
    (out / "notes.txt").write_text("keep\n")
    write_reports(spark, write_input_file(tmp_path, [trip(rate_code_id=1)]), str(out))
    assert (out / "jfkTrips.csv").read_text() == ""
    assert (out / "notes.txt").read_text() == "keep\n"
    assert read_reports(spark, str(out)).isEmpty()


def test_strict_mode_fails_on_invalid_unused_field_and_writes_nothing(
    spark, tmp_path, out
):
    with pytest.raises(InvalidLineError, match="bad_float in tolls_amount"):
        write_reports(
            spark,
            write_input_file(tmp_path, AIRPORT_TRIPS, line(tolls_amount="inf")),
            str(out),
            strict=True,
        )
    assert not out.exists()


def test_time_zone_shifts_windows_but_output_keeps_local_timestamps(
    spark, tmp_path, out
):
    write_reports(
        spark,
        write_input_file(tmp_path, LONG_TRIPS),
        str(out),
        reports=ReportFiles(zone="Europe/Madrid"),
    )
    extra_line = "(7,2019-06-01,5,2019-06-01 02:57:00.0,2019-06-01 03:31:00.0)"
    assert read_sorted_lines(out / "largeTrips.csv") == sorted(
        [*LONG_TRIP_LINES[Reading.DOCUMENTED], extra_line]
    )


def test_cli_writes_part_files_and_reports_strict_mode_failure(
    spark, tmp_path, out, capsys
):
    args = [
        "reports",
        "--input",
        write_input_file(tmp_path, AIRPORT_TRIPS, "vendor,pickup"),
        "--output",
        str(out),
    ]
    assert main([*args, "--strict"], spark) == 1
    assert "too_few_fields" in capsys.readouterr().err
    assert main([*args, "--parts"], spark) == 0
    assert (out / "jfkTrips.csv").is_dir()
    assert read_sorted_lines(out / "jfkTrips.csv") == AIRPORT_LINES


def test_report_rules_are_configurable(spark):
    trips_df = make_df(spark, AIRPORT_TRIPS)
    metered_rule = AirportRule(rate_code=1, min_passengers=5, window=timedelta(days=1))
    assert collect_sorted_rows(airport(trips_df, metered_rule)) == [
        (1, at("00:25"), at("02:40"), 5)
    ]
    very_long_rule = LongTripRule(
        min_minutes=90, min_trips=2, window=timedelta(minutes=20)
    )
    assert collect_sorted_rows(long_trips(trips_df, very_long_rule)) == [
        (1, date(2019, 6, 1), 2, at("00:20"), at("02:40"))
    ]
    with pytest.raises(ValueError):
        AirportRule(window=timedelta(0))


def test_rerun_overwrites_report_table(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "tables", trips=AIRPORT_TRIPS)
    assert airport_report(spark, data_dir, output=str(out)).count() == 4
    assert (
        airport_report(spark, data_dir, AirportRule(min_passengers=6), str(out)).count()
        == 1
    )


def test_durations_truncate_toward_zero_and_literal_minutes_wrap_preserving_sign(spark):
    expected = {
        0: (0, 0),
        1199: (19, 19),
        1200: (20, 20),
        3600: (60, 0),
        4799: (79, 19),
    }
    expected |= {-30: (0, 0), -4200: (-70, -10)}
    trips_df = make_df(
        spark, [trip(minutes=seconds / 60, trip_id=seconds) for seconds in expected]
    )
    actual = collect_sorted_rows(
        compute_trip_durations(trips_df),
        "trip_id",
        "duration_minutes",
        "literal_minutes",
    )
    assert {seconds: tuple(minutes) for seconds, *minutes in actual} == expected
