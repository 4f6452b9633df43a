"""Check that every job with a DuckDB reference query returns exactly the same rows as that query."""

import pytest

from cabtally.catalog import discover_table_jobs
from cabtally.sql_statements import PACKAGE_ROOT, load_sql
from tests.builders import write_tables
from tests.comparison import assert_matches_sql

STATEMENTS = {path.stem for path in PACKAGE_ROOT.rglob("*.sql")}
JOBS = {name: job for name, job in discover_table_jobs().items() if name in STATEMENTS}

MAIN_JOBS = [
    "run_both_reports",
    "ingest_trips",
    "validate_trips",
    "airport_report",
    "long_trip_report",
    "long_trip_report_literal",
    "stream_long_trip_report",
    "airport_surge_alarms",
    "airport_travel_times",
]

# Jobs that switch plans when a table is too large to broadcast, or whose windows may span batches.
SIZE_AWARE_JOBS = [
    "agg_long_trip_fold",
    "append_new_trips",
    "apply_trip_amendments",
    "consolidate_and_report",
    "district_flows",
    "near_duplicate_trip_groups",
    "pickup_order_audit",
    "report_source_trips",
    "resent_file_overlaps",
    "restate_reports",
    "run_both_reports_file_order",
    "slow_long_trips",
    "stream_late_trips",
    "stream_long_trip_report_literal",
    "stream_reversal_matches",
    "strict_file_load",
    "trip_chains",
    "watermark_delay_sweep",
]

JOBS_WITH_FIXED_ROWS = [
    "line_field_profile",
    "long_trip_threshold_sweep",
    "watermark_delay_sweep",
]
MULTI_STEP_JOBS = [
    "append_new_trips",
    "ingest_trips",
    "run_both_reports",
    "run_both_reports_file_order",
    "stream_airport_report",
    "stream_reversal_matches",
    "trip_chains",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, load_sql(name))


@pytest.mark.parametrize("name", [*JOBS_WITH_FIXED_ROWS, *MULTI_STEP_JOBS])
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, load_sql(name))
