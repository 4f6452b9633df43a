"""Test running jobs by name from the CLI. Text file commands are tested alongside their jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cabtally.__main__ import main
from cabtally.catalog import FEED_JOBS, discover_table_jobs
from tests.builders import (
    make_arrow_table,
    at,
    line,
    collect_sorted_rows,
    trip,
    write_tables,
)


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    entries = capsys.readouterr().out.splitlines()
    assert [entry.split()[0] for entry in entries] == sorted(discover_table_jobs())
    assert all(entry.endswith(".") for entry in entries)


def test_run_prints_or_writes_result_and_overwrites_only_with_replace(
    spark, tmp_path, capsys
):
    command = [
        "run",
        "airport_report",
        "--data",
        write_tables(tmp_path / "tables", trips=[trip(), trip()]),
    ]
    assert main(command, spark) == 0
    assert "passenger_total" in capsys.readouterr().out

    output_path = str(tmp_path / "report")
    assert main([*command, "--output", output_path], spark) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        main([*command, "--output", output_path], spark)
    assert main([*command, "--output", output_path, "--replace"], spark) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "passenger_total") == [
        (4,)
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        trips=[trip(), trip("01:05")],
        trip_feed=[trip("00:15", received_ts=at("05:00"))],
        trip_lines=[{"file_name": "a.csv", "line_text": line()}],
        trip_amendments=[
            {"trip_id": 2, "issued_ts": at("09:00"), "change_kind": "void"}
        ],
    )


@pytest.mark.parametrize(
    ("job", "pattern"),
    [
        ("export_trip_lines", "lines/part-*"),
        ("sort_lines_for_replay", "part-*"),
        ("strict_file_load", "trips/version=0/part-*"),
        ("append_new_trips", "version=1/part-*"),
        ("backfill_airport_days", "trip_day=2019-06-01/part-*"),
        ("merge_long_trip_report", "windows/version=1/part-*"),
        ("apply_trip_amendments", "trips_amended/version=0/part-*"),
        ("restate_reports", "reports/version=1/part-*"),
    ],
)
def test_job_writes_files_to_given_store(spark, tables, tmp_path, job, pattern):
    assert (
        main(["run", job, "--data", tables, "--store", f"{tmp_path}/store"], spark) == 0
    )
    assert any(path.stat().st_size for path in (tmp_path / "store").glob(pattern))


def test_merge_into_same_store_is_idempotent(spark, tables, tmp_path, capsys):
    def run_merge():
        assert (
            main(
                [
                    "run",
                    "merge_airport_report",
                    "--data",
                    tables,
                    "--store",
                    str(tmp_path),
                ],
                spark,
            )
            == 0
        )
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
        }, capsys.readouterr().out

    first_run, second_run = run_merge(), run_merge()
    assert first_run == second_run and "updated" in first_run[1]


def test_read_only_job_rejects_store_option(spark, tables, tmp_path):
    with pytest.raises(SystemExit):
        main(
            ["run", "airport_rollup", "--data", tables, "--store", str(tmp_path)], spark
        )


def test_feed_job_emits_open_window_only_on_finish(spark, tmp_path):
    batch_dir = tmp_path / "in" / "monday"
    batch_dir.mkdir(parents=True)
    messages = [trip(pickup, received_ts=at("05:00")) for pickup in ("00:10", "01:10")]
    pq.write_table(
        make_arrow_table("trip_feed", messages), batch_dir / "messages.parquet"
    )
    path_args = [
        "--input",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/progress",
    ]

    for options, expected_count in (([], 1), (["--finish"], 2)):
        export_path = f"{tmp_path}/export-{expected_count}"
        assert (
            main(
                [
                    "stream-feed",
                    "airport-report",
                    *path_args,
                    *options,
                    "--export",
                    export_path,
                ],
                spark,
            )
            == 0
        )
        assert spark.read.parquet(export_path).count() == expected_count


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_without_input_files_returns_empty_result(spark, tmp_path, name):
    (tmp_path / "in").mkdir()
    job = FEED_JOBS[name](
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        f"{tmp_path}/progress",
        state_partitions=1,
    )
    job.finish()
    assert job.result().isEmpty()
