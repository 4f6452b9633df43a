"""Tests for table maintenance under reruns, crashes and out-of-order batches."""

import math
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from cabtally.operators import joins
from cabtally.operators.copies import find_new_trips
from cabtally.plans.upkeep.amendments import AmendableArchive, PublishedReports
from cabtally.plans.upkeep.archive import DeduplicatedArchive, deduplicate_trips
from cabtally.plans.upkeep.backfill import DailyAirportReport
from cabtally.plans.upkeep.consolidation import consolidate_and_report
from cabtally.plans.upkeep.merge import MergedReport
from cabtally.rules import LONG_TRIP_RULE
from cabtally.sources.versioned import KeyedTable
from tests.builders import as_line, at, make_df, collect_sorted_rows, trip, write_tables
from tests.failures import Crash, crashing_write


def make_amendment(amendment_id, trip_id, issued_at, change_kind, **fields):
    return trip(
        amendment_id=amendment_id,
        trip_id=trip_id,
        issued_ts=at(issued_at),
        change_kind=change_kind,
        **fields,
    )


def test_deduplication_matches_nulls_nans_and_signed_zeros_and_keeps_first_row_unchanged(
    spark,
):
    edge_values = {"tip_amount": math.nan, "payment_type": None}
    trips = [
        trip(extra=-0.0, **edge_values),
        trip(extra=0.0, **edge_values),
        trip(extra=0.0, store_and_fwd_flag="N ", **edge_values),
    ]
    deduplicated_rows = collect_sorted_rows(
        deduplicate_trips(make_df(spark, trips)), "trip_id", "extra", "copy_count"
    )
    assert repr(deduplicated_rows) == "[(1, -0.0, 2), (3, 0.0, 1)]"


def test_feed_ingestion_is_idempotent_and_does_not_rewrite_files(spark, tmp_path):
    archive = DeduplicatedArchive(spark, str(tmp_path))
    archive.seed(make_df(spark, [trip(extra=-0.0), trip(extra=-0.0)]))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}
    duplicates = [
        trip("01:00", received_ts=at(arrival)) for arrival in ("05:00", "04:00")
    ]
    messages = [trip(received_ts=at("03:00")), *duplicates]
    feed_df = make_df(spark, messages, "trip_feed")

    assert collect_sorted_rows(archive.offer(feed_df), "message_id") == [(3,)]
    assert archive.offer(feed_df).isEmpty()
    assert archive.read().count() == 3
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before


@pytest.mark.parametrize(
    "broadcast_bytes",
    [10_000, 100, 1],
    ids=["by ride", "by vendor and hour", "whole archive"],
)
def test_find_new_trips_excludes_archived_trips_for_every_pruning_strategy(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    archived_trips = [
        trip("00:01"),
        trip(vendor_id=None, pickup_ts=None),
        trip("00:03", tip_amount=1),
        trip("09:00"),
    ]
    incoming_df = make_df(spark, [*archived_trips[:2], trip("00:03"), trip("00:04")])
    assert collect_sorted_rows(
        find_new_trips(incoming_df, make_df(spark, archived_trips), ["trip_id"]),
        "trip_id",
    ) == [(3,), (4,)]


def test_late_arriving_amendments_do_not_overwrite_newer_ones(spark, tmp_path):
    archive = AmendableArchive(make_df(spark, [trip(), trip(), trip()]), str(tmp_path))
    newer = [
        make_amendment(10, 1, "12:00", "void"),
        make_amendment(11, 2, "12:00", "replace", vendor_id=7),
        make_amendment(12, 3, "12:00", "VOID"),
    ]
    older = [
        make_amendment(20, 1, "11:00", "replace"),
        make_amendment(21, 2, "11:00", "void"),
        make_amendment(22, 4, "11:00", "replace"),
    ]
    archive.amend(make_df(spark, newer, "trip_amendments"))
    with crashing_write("trips"), pytest.raises(Crash):
        archive.amend(make_df(spark, older, "trip_amendments"))
    assert collect_sorted_rows(archive.read(), "trip_id") == [(2,), (3,)]

    archive.amend(make_df(spark, older + newer[2:], "trip_amendments"))
    assert collect_sorted_rows(
        archive.read(), "trip_id", "vendor_id", "amendment_id"
    ) == [(2, 7, 11), (3, 1, None), (4, 1, 22)]
    assert collect_sorted_rows(archive.quarantine(), "amendment_id") == [(12,)]


def test_restate_applies_inserts_updates_and_deletes_to_published_reports(
    spark, tmp_path
):
    reports = PublishedReports(spark, str(tmp_path))
    reports.publish(make_df(spark, [trip()] * 5))
    amended_df = make_df(spark, [trip()] * 4 + [trip(vendor_id=2)])

    changes_df = reports.restate(
        amended_df, make_df(spark, [trip(), trip(vendor_id=2)])
    )
    assert collect_sorted_rows(
        changes_df, "report_name", "vendor_id", "restatement", "old_total", "new_total"
    ) == [
        ("airport", 1, "changed", 10, 8),
        ("airport", 2, "added", None, 2),
        ("long_trip", 1, "removed", 5, None),
    ]
    assert collect_sorted_rows(reports.read(), "report_name", "vendor_id", "total") == [
        ("airport", 1, 8),
        ("airport", 2, 2),
    ]
    assert reports.restate(amended_df, amended_df).isEmpty()


def test_single_amendment_writes_one_row_and_does_not_rewrite_files(spark, tmp_path):
    archive = AmendableArchive(make_df(spark, [trip()] * 500), str(tmp_path))
    initial_amendments = [
        make_amendment(trip_id, trip_id, "11:00", "replace") for trip_id in range(1, 51)
    ]
    archive.amend(make_df(spark, initial_amendments, "trip_amendments"))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    archive.amend(
        make_df(spark, [make_amendment(99, 7, "12:00", "void")], "trip_amendments")
    )
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("part-*")) - set(mtimes_before)
        )
        == 1
    )
    assert archive.read().count() == 499


def test_restate_recomputes_only_windows_affected_by_amendments(spark, tmp_path):
    trips_df = make_df(spark, [trip("00:10", 5), trip("01:10", 5), trip("02:10", 5)])
    archive = AmendableArchive(trips_df, f"{tmp_path}/archive")
    reports = PublishedReports(spark, f"{tmp_path}/reports")
    # Deliberately publish a wrong total for the 01:00 window. It only changes if that window is recomputed.
    reports.publish(trips_df.union(make_df(spark, [trip("01:20", 5)])))

    for amendment_id, pickup in enumerate(("02:20", "05:20")):
        amendment_df = make_df(
            spark,
            [
                make_amendment(
                    amendment_id, 1, "12:00", "replace", pickup=pickup, minutes=5
                )
            ],
            "trip_amendments",
        )
        archive.amend(amendment_df)
        reports.restate(archive.read(), archive.editions(amendment_df))
    assert collect_sorted_rows(reports.read(), "window_start", "total") == [
        (at("01:00"), 4),
        (at("02:00"), 2),
        (at("05:00"), 2),
    ]


def test_consolidation_deduplicates_trips_and_preserves_amendments_on_replay(
    spark, tmp_path
):
    unchanged, voided, replaced, feed_trip, csv_trip = (
        trip(passenger_count=count) for count in (2, 30, 400, 5000, 60_000)
    )
    amendments = [
        make_amendment(1, 3, "12:00", "void"),
        make_amendment(2, 4, "12:00", "replace", passenger_count=700_000),
        make_amendment(3, 1, "12:00", "Void"),
    ]
    # The last line is deliberately malformed.
    raw_lines = [
        *map(as_line, (unchanged, replaced, feed_trip, csv_trip, csv_trip)),
        "junk",
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        trips=[unchanged, unchanged, voided, replaced, trip(vendor_id=None)],
        trip_amendments=amendments,
        trip_feed=[
            {**row, "received_ts": at("09:00")}
            for row in (voided, feed_trip, feed_trip)
        ],
        trip_lines=[{"file_name": "a.csv", "line_text": text} for text in raw_lines],
    )
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert collect_sorted_rows(
            consolidate_and_report(spark, input_dir, str(output_dir)),
            "report_name",
            "report_total",
        ) == [("airport", 765_002)]
    assert pq.read_table(output_dir / "trips").shape == (5, 18)
    assert pq.read_table(output_dir / "quarantine/amendments")[
        "amendment_id"
    ].to_pylist() == [3]
    assert collect_sorted_rows(spark.read.text(f"{output_dir}/quarantine/lines")) == [
        ("junk",)
    ]
    assert (output_dir / "jfkTrips.csv").read_text().endswith(",765002)\n")


def test_batch_is_merged_exactly_once_after_crash(spark, tmp_path):
    report = MergedReport(spark, str(tmp_path), LONG_TRIP_RULE)
    batch_df = make_df(spark, [trip()] * 3)
    assert report.merge(batch_df, "monday")
    with crashing_write("deliveries"), pytest.raises(Crash):
        report.merge(batch_df, "tuesday")
    assert report.read().isEmpty()

    assert report.merge(batch_df, "tuesday")
    assert not report.merge(batch_df, "monday")
    assert collect_sorted_rows(report.read(), "trip_count", "merge_action") == [
        (6, "inserted")
    ]


def test_backfill_overwrites_or_clears_only_partitions_in_range(spark, tmp_path):
    day1_trip, day2_trip, day3_trip = (
        trip(f"2019-06-0{day} 23:59") for day in (1, 2, 3)
    )
    report = DailyAirportReport(spark, str(tmp_path))
    report.write(
        make_df(spark, [day1_trip, day1_trip, day2_trip, day2_trip, day3_trip])
    )
    day1_files = set((tmp_path / "trip_day=2019-06-01").iterdir())

    report.backfill(
        make_df(spark, [day1_trip, day2_trip, day2_trip]),
        date(2019, 6, 2),
        date(2019, 6, 4),
    )
    assert collect_sorted_rows(report.read(), "trip_day", "passenger_total") == [
        (date(2019, 6, 1), 4),
        (date(2019, 6, 2), 2),
    ]
    assert set((tmp_path / "trip_day=2019-06-01").iterdir()) == day1_files


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_every=2
    )
    expected = {}
    for version, changes in enumerate(
        [{1: 1, 2: None, None: 1}, {1: None, 3: 2}, {None: 3}, {1: 4, 3: None}, {}]
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.write(
            spark.createDataFrame(rows, "key int, value int, is_deleted boolean"),
            version,
        )
        expected = {
            key: value
            for key, value in {**expected, **changes}.items()
            if value is not None
        }
        assert Counter(collect_sorted_rows(table.read())) == Counter(expected.items())
