"""Test parsing, loading and exporting trip text files. The malformed lines are synthetic."""

import math

import pytest

from cabtally.__main__ import main
from cabtally.operators.parsing import find_invalid_lines, parse_valid_trips
from cabtally.plans.ingest.export import export_trips, write_in_pickup_order
from cabtally.plans.ingest.load import LoadedTrips, load_files
from cabtally.plans.ingest.strict import StrictLoader
from cabtally.schema import TRIP_FIELDS
from cabtally.sources.tables import read_table
from tests.builders import (
    DEFAULT_TRIP,
    at,
    make_df,
    line,
    make_lines_df,
    collect_sorted_rows,
    trip,
)
from tests.failures import Crash, crashing_write

REJECTED_LINES = {
    "": (None, "too_few_fields"),
    line().rsplit(",", 1)[0]: (None, "too_few_fields"),
    line().replace(",", ";"): (None, "too_few_fields"),
    ",".join(TRIP_FIELDS): ("vendor_id", "bad_integer"),
    line(vendor_id='"1"'): ("vendor_id", "bad_integer"),
    line(passenger_count=" 2"): ("passenger_count", "bad_integer"),
    line(passenger_count="2.0"): ("passenger_count", "bad_integer"),
    line(payment_type=2**31): ("payment_type", "bad_integer"),
    line(passenger_count="", extra="x"): ("passenger_count", "empty_field"),
    line(congestion_surcharge=""): ("congestion_surcharge", "empty_field"),
    line(fare_amount="inf"): ("fare_amount", "bad_float"),
    line(fare_amount="9" * 20_000 + "x"): ("fare_amount", "bad_float"),
    line(pickup_ts="2019-06-01T00:05:00"): ("pickup_ts", "bad_timestamp"),
    line(pickup_ts="2019-06-01"): ("pickup_ts", "bad_timestamp"),
    line(dropoff_ts="2019-06-31 00:05:00"): ("dropoff_ts", "bad_timestamp"),
}

ACCEPTED_VALUES = [
    ("vendor_id", "+007", 7),
    ("trip_distance", " .50\t", 0.5),
    ("trip_distance", "25e-1f", 2.5),
    ("trip_distance", "1e50", math.inf),
    ("trip_distance", "16777217.0000001", 16777218.0),
    ("store_and_fwd_flag", "", ""),
    ("store_and_fwd_flag", ' "n', ' "n'),
    ("congestion_surcharge", "1,further,fields", 1.0),
    ("pickup_ts", "2019-6-1 0:5:7", at("00:05:07")),
    ("pickup_ts", "1969-12-31 23:59:59.999999999", at("1969-12-31 23:59:59.999")),
]


def test_invalid_lines_report_first_invalid_field(spark):
    actual = collect_sorted_rows(
        find_invalid_lines(make_lines_df(spark, [*REJECTED_LINES, line()])),
        "line_text",
        "bad_field",
        "reason",
    )
    assert {text: tuple(error) for text, *error in actual} == REJECTED_LINES


def test_parses_valid_edge_case_values(spark):
    lines = make_lines_df(
        spark, [line(**{field: text}) for field, text, _ in ACCEPTED_VALUES]
    )
    expected = [
        (line_id, *{**DEFAULT_TRIP, field: value}.values())
        for line_id, (field, _, value) in enumerate(ACCEPTED_VALUES, 1)
    ]
    assert (
        collect_sorted_rows(parse_valid_trips(lines), "line_id", *TRIP_FIELDS)
        == expected
    )


def test_dst_overlap_uses_earlier_instant_and_dst_gap_shifts_forward(spark):
    lines = make_lines_df(
        spark, [line(pickup_ts="2024-11-03 01:30:00", dropoff_ts="2024-03-10 02:30:00")]
    )
    timestamps = collect_sorted_rows(
        parse_valid_trips(lines, "America/New_York"), "pickup_ts", "dropoff_ts"
    )
    assert timestamps == [(at("2024-11-03 05:30"), at("2024-03-10 07:30"))]


def test_load_overwrites_table_and_quarantine(spark, tmp_path):
    source = tmp_path / "rides.csv"
    target = str(tmp_path / "table")
    source.write_bytes(f"{line()}\r\n junk \r\n{line()}".encode())
    loaded = load_files(spark, str(source), target)
    assert (loaded.trips().count(), collect_sorted_rows(loaded.quarantine())) == (
        2,
        [(" junk ",)],
    )

    source.write_text(line(vendor_id=5))
    assert main(["load", "--input", str(source), "--output", target], spark) == 0
    loaded = LoadedTrips(spark, target)
    assert (
        collect_sorted_rows(loaded.trips(), "vendor_id"),
        collect_sorted_rows(loaded.quarantine()),
    ) == ([(5,)], [])


@pytest.mark.parametrize("output", ["", "rides.csv"])
def test_load_does_not_overwrite_unmanaged_files(spark, tmp_path, output):
    source = tmp_path / "rides.csv"
    source.write_text(line())
    with pytest.raises(FileExistsError, match="rides.csv"):
        load_files(spark, str(source), str(tmp_path / output))
    assert source.read_text() == line()


def test_strict_load_is_atomic_and_idempotent_after_crash(spark, tmp_path):
    first_batch = make_lines_df(spark, [line(), line()], "a.csv")
    second_batch = make_lines_df(spark, [line(), ""], "b.csv").union(
        make_lines_df(spark, [line()], "c.csv")
    )
    loader = StrictLoader(spark, str(tmp_path))
    loader.offer(first_batch)
    with crashing_write("ledger"), pytest.raises(Crash):
        loader.offer(second_batch)
    assert loader.trips().count() == 2

    loader.offer(second_batch.union(first_batch))
    loader.offer(second_batch)
    assert collect_sorted_rows(
        loader.statement(), "file_name", "load_status", "loaded_trips"
    ) == [
        ("a.csv", "loaded", 2),
        ("b.csv", "rejected", 0),
        ("c.csv", "loaded", 1),
    ]


def test_export_round_trips_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    valid_trips = [
        trip("00:05:00.120"),
        trip("1969-12-31 23:59:59.5", store_and_fwd_flag="", fare_amount=-58.25),
    ]
    invalid_trips = [
        trip(extra=math.nan),
        trip(store_and_fwd_flag="a\nb"),
        trip(payment_type=None),
    ]
    export_trips(make_df(spark, valid_trips + invalid_trips), str(tmp_path))

    loaded = load_files(spark, str(tmp_path / "lines"), str(tmp_path / "table"))
    assert collect_sorted_rows(loaded.trips()) == collect_sorted_rows(
        make_df(spark, valid_trips), *TRIP_FIELDS
    )
    reasons = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "trip_id", "reason"
    )
    assert reasons == [
        (3, "implausible_float"),
        (4, "separator_in_flag"),
        (5, "null_field"),
    ]


def test_part_files_sorted_by_name_match_replay_order(spark, awkward_dir, tmp_path):
    numbered_df = write_in_pickup_order(
        read_table(spark, awkward_dir, "trip_lines"), str(tmp_path), file_count=12
    )
    part_files = sorted(tmp_path.glob("part-*"))
    written_lines = "".join(
        path.read_text(encoding="utf-8") for path in part_files
    ).split("\n")[:-1]
    assert len(part_files) == 12
    assert list(enumerate(written_lines, 1)) == collect_sorted_rows(
        numbered_df, "replay_no", "line_text"
    )
