"""Test jobs on text files: line order, strict mode, reruns and long-running streams. Malformed lines are synthetic."""

from dataclasses import replace
from datetime import timedelta
from urllib.parse import unquote

import pytest

from cabtally.__main__ import main
from cabtally.operators.parsing import InvalidLineError
from cabtally.plans.ingest.load import load_files
from cabtally.plans.reports.batch import Reading
from cabtally.plans.reports.file_job import read_reports, write_reports
from cabtally.plans.reports.file_order import (
    read_reports_per_file,
    write_reports_per_file,
)
from cabtally.plans.reports.tallies import (
    parse_report_input,
    compute_partial_aggregates,
)
from cabtally.rules import REPORT_RULES
from cabtally.session import overridden
from cabtally.sources.scratch import materialize
from cabtally.sources.text import read_lines_with_position
from cabtally.streaming.text_files import StreamingLoad, StreamingReportFiles
from tests.builders import as_line, at, line, make_lines_df, collect_sorted_rows, trip

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def folders(inbox, tmp_path):
    return str(inbox), f"{tmp_path}/out", f"{tmp_path}/progress"


def rows_to_text(*rows):
    return "".join(f"{row if isinstance(row, str) else as_line(row)}\n" for row in rows)


def make_metered_trip(pickup, minutes):
    return trip(pickup, minutes, rate_code_id=1)


def test_per_file_reports_match_expected_lines_for_unordered_input(
    spark, inbox, tmp_path
):
    unordered_rows = [
        trip("00:30", 25),
        # Out of order, but its hourly window is still open. The long-trip count is now 2, spanning 00:10 to 00:55.
        trip("00:10", 25, passenger_count=3),
        # A short metered trip neither closes an airport window nor changes the long-trip count.
        make_metered_trip("01:30", 5),
        trip("00:20", 25, passenger_count=4),
        # Another vendor's trip closes the first airport window, so the next trip counts only as the fourth long trip.
        trip("01:00", 5, vendor_id=2),
        trip("00:15", 25, passenger_count=50),
        "junk",
        make_metered_trip("00:12", 25),
        # Another vendor's short trip closes the three-hour window, so the last trip is dropped as late.
        trip("03:00", 1, vendor_id=2, rate_code_id=1),
        make_metered_trip("00:11", 25),
    ]
    (inbox / "a+b 100%.csv").write_text(rows_to_text(*unordered_rows))
    (inbox / "later").mkdir()
    (inbox / "later/a+b 100%.csv").write_text(rows_to_text(trip("00:40", 1)))
    assert (
        main(
            ["file-reports", "--input", str(inbox), "--output", f"{tmp_path}/out"],
            spark,
        )
        == 0
    )

    lines_by_partition = {
        tuple(unquote(name.partition("=")[2]) for name in path.parts[-3:-1]): sorted(
            path.read_text().splitlines()
        )
        for path in tmp_path.glob("out/reports/*/*/part-*")
    }
    assert lines_by_partition == {
        ("a+b 100%.csv", "jfkTrips.csv"): [
            "(1,2019-06-01 00:10:00.0,2019-06-01 00:55:00.0,9)",
            "(2,2019-06-01 01:00:00.0,2019-06-01 01:05:00.0,2)",
        ],
        ("a+b 100%.csv", "largeTrips.csv"): [
            "(1,2019-06-01,5,2019-06-01 00:10:00.0,2019-06-01 00:55:00.0)"
        ],
        ("later/a+b 100%.csv", "jfkTrips.csv"): [
            "(1,2019-06-01 00:40:00.0,2019-06-01 00:41:00.0,2)"
        ],
        ("later/a+b 100%.csv", "largeTrips.csv"): [],
    }
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/out/quarantine")) == [
        ("junk",)
    ]

    with pytest.raises(InvalidLineError):
        write_reports_per_file(spark, str(inbox), f"{tmp_path}/out", strict=True)
    assert read_reports_per_file(spark, f"{tmp_path}/out").count() == 4
    write_reports_per_file(
        spark, f"{inbox}/later/a+b 100%.csv", f"{tmp_path}/out", strict=True
    )
    assert collect_sorted_rows(
        read_reports_per_file(spark, f"{tmp_path}/out"), "file_name"
    ) == [("a+b 100%.csv",)]


def test_per_file_reports_match_literal_mode_for_sorted_file_split_across_partitions(
    spark, inbox, tmp_path
):
    trips = [
        trip(at("00:00") + timedelta(seconds=47 * n), 5 + n * 7 % 31, vendor_id=n % 3)
        for n in range(900)
    ]
    (inbox / "sorted.csv").write_text(rows_to_text(*trips))
    write_reports(spark, str(inbox), f"{tmp_path}/whole", Reading.LITERAL)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df = read_lines_with_position(spark, str(inbox)).selectExpr(
            "arrival", "line_text", "spark_partition_id()"
        )
        _, lines, partition_ids = zip(*collect_sorted_rows(lines_df))
        write_reports_per_file(spark, str(inbox), f"{tmp_path}/per_file")
    assert list(lines) == list(map(as_line, trips)) and len(set(partition_ids)) > 5

    expected = collect_sorted_rows(read_reports(spark, f"{tmp_path}/whole"))
    assert {name for name, _ in expected} == {"jfkTrips.csv", "largeTrips.csv"}
    assert (
        collect_sorted_rows(
            read_reports_per_file(spark, f"{tmp_path}/per_file"),
            "report_file",
            "report_line",
        )
        == expected
    )


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, inbox, tmp_path):
    (inbox / "a.csv").write_text(
        rows_to_text(BYTE_ORDER_MARK + line(), BYTE_ORDER_MARK + line()),
        encoding="utf-8",
    )
    (inbox / "b.csv").write_text(
        rows_to_text(BYTE_ORDER_MARK + "header"), encoding="utf-8"
    )
    loaded = load_files(spark, str(inbox), f"{tmp_path}/table")
    assert loaded.trips().count() == 1
    assert collect_sorted_rows(loaded.quarantine()) == [
        ("header",),
        (BYTE_ORDER_MARK + line(),),
    ]


def test_failed_strict_load_preserves_existing_table(spark, inbox, tmp_path):
    args = ["load", "--strict", "--input", str(inbox), "--output", f"{tmp_path}/table"]
    (inbox / "a.csv").write_text(line())
    assert main(args, spark) == 0
    (inbox / "b.csv").write_text(rows_to_text(line(), line(extra="")))
    assert main(args, spark) == 1
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1


@pytest.mark.parametrize("command", ["stream-load", "stream-reports"])
def test_strict_stream_fails_on_invalid_line_and_resumes_after_fix(
    spark, inbox, folders, capsys, command
):
    args = [
        command,
        "--strict",
        "--input",
        folders[0],
        "--output",
        folders[1],
        "--checkpoint",
        folders[2],
    ]

    def read_passenger_total():
        if command == "stream-load":
            return StreamingLoad(spark, *folders).result().first().passenger_total
        return int(
            read_reports(spark, folders[1])
            .first()
            .report_line.strip(")")
            .rpartition(",")[2]
        )

    (inbox / "a.csv").write_text(line())
    assert main(args, spark) == 0
    (inbox / "b.csv").write_text(
        rows_to_text(line(passenger_count=30), line(mta_tax="free"))
    )
    (inbox / "c.csv").write_text(line(passenger_count=400))
    assert main(args, spark) == 1
    assert "free" in capsys.readouterr().err and read_passenger_total() == 2

    (inbox / "b.csv").write_text(line(passenger_count=30))
    assert main(args, spark) == 0
    assert read_passenger_total() == 432


def test_later_file_can_increase_or_retract_literal_mode_count(spark, inbox, folders):
    args = [
        "--reading",
        "literal",
        "--input",
        folders[0],
        "--output",
        folders[1],
        "--checkpoint",
        folders[2],
    ]
    other_window_trips = [make_metered_trip("06:00", 25)] * 5
    batches = [
        (
            [
                *other_window_trips,
                *[make_metered_trip(f"00:0{minute}", 25) for minute in range(1, 6)],
            ],
            [5, 5],
        ),
        ([make_metered_trip("00:00", 25), make_metered_trip("00:40", 25)], [7, 5]),
        # The accumulated 65-minute span wraps to 5, below the long-trip threshold, so even a short trip resets the count.
        ([make_metered_trip("00:50", 1)], [5]),
    ]
    for index, (trips, expected_counts) in enumerate(batches):
        (inbox / f"{index}.csv").write_text(rows_to_text(*trips))
        assert main(["stream-reports", *args], spark) == 0
        report_rows = [
            text.split(",")
            for _, text in collect_sorted_rows(read_reports(spark, folders[1]))
        ]
        assert [
            int(row[2]) for row in sorted(report_rows, key=lambda row: row[3])
        ] == expected_counts


def test_stream_with_new_checkpoint_overwrites_quarantine_and_reports(
    spark, inbox, folders, tmp_path
):
    job = StreamingReportFiles(spark, *folders, max_files_per_batch=1)
    for file_name in ("a.csv", "b.csv"):
        (inbox / file_name).write_text(rows_to_text(line(), "junk"))
    job.finish()
    assert job.quarantine.read().count() == 2

    (tmp_path / "clean").mkdir()
    (tmp_path / "clean/a.csv").write_text(line())
    rerun = replace(
        job, input_dir=f"{tmp_path}/clean", checkpoint_dir=f"{tmp_path}/other"
    )
    rerun.finish()
    assert rerun.quarantine.read().isEmpty()
    assert rerun.result().first().report_line.endswith(",2)")


def test_compaction_bounds_versions_read_on_publish_after_many_batches(spark, folders):
    job = StreamingReportFiles(spark, *folders)
    batch_df = materialize(
        compute_partial_aggregates(
            parse_report_input(make_lines_df(spark, [line(), "junk"]), "UTC"),
            REPORT_RULES,
        )
    )
    for batch_id in range(40):
        job.tallies.write(batch_df, batch_id)
    job.publish()
    assert (
        len({path.split("/")[-2] for path in job.tallies.read().inputFiles()})
        <= job.tallies.compact_every
    )
    assert collect_sorted_rows(job.result(), "report_line") == [
        ("(1,2019-06-01 00:05:00.0,2019-06-01 00:50:00.0,80)",),
        ("(1,2019-06-01,40,2019-06-01 00:05:00.0,2019-06-01 00:50:00.0)",),
    ]
