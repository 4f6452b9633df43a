"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from cabtally.functions.times import HOUR
from cabtally.learning.anomalies import score_trip_anomalies
from cabtally.operators import joins
from cabtally.operators.joins import Lookup, changed_keys_filter
from cabtally.operators.lateness import feed_arrival, window_closings
from cabtally.operators.parsing import parse_valid_trips
from cabtally.operators.windows import assign_windows
from cabtally.plans.airport.demand import airport_top_vendors
from cabtally.plans.fleet.occupancy import peak_concurrent_trips
from cabtally.plans.ingest.profile import line_field_profile
from cabtally.plans.long_trips.episodes import long_trip_rolling_three_hours
from cabtally.plans.long_trips.thresholds import long_trip_threshold_sweep
from cabtally.plans.quality.records import fare_total_mismatches
from cabtally.plans.reports.audit import vendor_window_activity
from cabtally.plans.reports.batch import Reading, airport, long_trips
from cabtally.plans.reports.tallies import (
    parse_report_input,
    compute_partial_aggregates,
)
from cabtally.plans.upkeep.amendments import get_latest_amendments
from cabtally.plans.upkeep.archive import deduplicate_trips
from cabtally.rules import REPORT_RULES
from cabtally.session import overridden
from cabtally.sources.replay import split_by_range
from cabtally.sources.tables import read_table
from cabtally.sources.versioned import KeyedTable
from tests.builders import make_df, collect_sorted_rows, trip

# Bytecode size limit for JIT compilation. The JVM interprets larger methods, which is many times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_airport_report_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_dir, plan_of
):
    plan = plan_of(airport(read_table(spark, small_dir, "trips")))
    assert (
        "EqualTo(rate_code_id,2)" in plan
        and "GreaterThanOrEqual(passenger_count,2)" in plan
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_sum" in plan


def test_report_on_text_input_parses_lines_once_and_skips_float_casts(
    spark, small_dir, plan_of
):
    plan = plan_of(
        long_trips(parse_valid_trips(read_table(spark, small_dir, "trip_lines")))
    )
    assert plan.count("RLIKE") == plan.count("split(") == 1
    assert "as float" not in plan


def test_reports_and_quarantine_share_one_scan_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        compute_partial_aggregates(
            parse_report_input(read_table(spark, small_dir, "trip_lines"), "UTC"),
            REPORT_RULES,
        )
    )
    assert (
        plan.count("RLIKE")
        == count_plan_nodes(plan, "Scan parquet")
        == count_plan_nodes(plan, "Exchange")
        == 1
    )
    assert count_plan_nodes(plan, "HashAggregate") == 2 and "Sort" not in plan


def test_literal_mode_scans_source_once_for_large_windows(spark, as_if_huge):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    trips = make_df(spark, [trip()] * 200)
    report = long_trips(
        trips.mapInArrow(count_rows, trips.schema), reading=Reading.LITERAL
    )
    assert collect_sorted_rows(report, "trip_count") == [(200,)]
    assert rows_read.value == 200


def test_large_anti_join_prefilter_excludes_most_rows_from_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    shuffled_row_counts = []
    monkeypatch.setattr(
        Lookup,
        "_shuffle_join",
        lambda _, df, *args: shuffled_row_counts.append(df.count()) or df,
    )
    Lookup.of(spark.range(0, 100_000, 1000)).join_to(
        spark.range(100_000), ["id"], "anti"
    )
    assert 100 <= shuffled_row_counts[0] < 110


def test_window_closings_use_hash_aggregation(spark, small_dir, plan_of):
    windowed_df = assign_windows(
        read_table(spark, small_dir, "trip_feed"), HOUR
    ).select("*", feed_arrival())
    plan = plan_of(window_closings(windowed_df, HOUR))
    assert count_plan_nodes(plan, "HashAggregate") == 2 and "SortAggregate" not in plan


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(deduplicate_trips(read_table(spark, small_dir, "trips")))
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_min" in plan


def test_replay_batch_pushes_down_range_filter(spark, small_dir, plan_of):
    _, second_batch = split_by_range(
        read_table(spark, small_dir, "trip_feed"), "received_ts", 2
    )
    assert "GreaterThanOrEqual(received_ts" in plan_of(second_batch)


@pytest.mark.parametrize(
    "job", [fare_total_mismatches, line_field_profile, score_trip_anomalies]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, small_dir, capsys, job):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        job(spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "job", [vendor_window_activity, long_trip_threshold_sweep, peak_concurrent_trips]
)
def test_trips_are_scanned_once(spark, small_dir, plan_of, job):
    assert count_plan_nodes(plan_of(job(spark, small_dir)), "Scan parquet") == 1


def test_unchanged_keys_are_filtered_out_before_merging_versions(
    spark, tmp_path, plan_of
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for version in range(2):
        table.write(spark.range(100), version)
    changed_df = table.read(narrow=changed_keys_filter(spark.range(3), ["id"]))
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan_of(changed_df), re.MULTILINE)
    assert changed_df.count() == 3
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")


def test_rolling_windows_do_not_use_join(spark, small_dir, plan_of):
    assert "Join" not in plan_of(long_trip_rolling_three_hours(spark, small_dir))


def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    amendments = read_table(spark, small_dir, "trip_amendments")
    for result in (
        airport_top_vendors(spark, small_dir),
        get_latest_amendments(amendments),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(result))
