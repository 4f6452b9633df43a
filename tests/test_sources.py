"""Test scratch storage, session config overrides and splitting historical data into replay batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabtally.session import PARQUET_SETTINGS, overridden
from cabtally.sources.parquet import write_parquet
from cabtally.sources.replay import split_by_range
from cabtally.sources.scratch import materialize, short_lived
from tests.builders import make_df, collect_sorted_rows, trip
from tests.failures import Crash


def test_overridden_config_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Crash), overridden(
        spark, {"spark.sql.shuffle.partitions": "5", "made.up.setting": "on"}
    ):
        assert spark.conf.get("made.up.setting") == "on"
        raise Crash
    assert spark.conf.getAll == original_conf


def test_timestamps_are_written_as_int64_for_statistics_regardless_of_session_config(
    spark, tmp_path
):
    with overridden(spark, dict.fromkeys(PARQUET_SETTINGS, "INT96")):
        write_parquet(
            make_df(spark, [trip()]).select("pickup_ts").coalesce(1), str(tmp_path)
        )
    (part_file,) = tmp_path.glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).physical_type == "INT64"


def test_short_lived_deletes_only_data_materialized_in_its_scope(spark, own_scratch):
    retained_df = materialize(spark.range(3))
    original_paths = set(own_scratch.iterdir())
    with short_lived(spark):
        part_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert part_file.exists()
    assert not part_file.exists()
    assert set(own_scratch.iterdir()) == original_paths
    assert retained_df.count() == 3


def test_range_splits_contain_each_row_once_and_keep_equal_timestamps_together(spark):
    pickup_times = [
        "1969-12-31 23:59:59.5",
        *["00:10"] * 5,
        "00:10:00.5",
        "00:20",
        "00:30",
        "00:30",
    ]
    trips_df = make_df(spark, [trip(pickup_ts=None), *map(trip, pickup_times)])
    splits = [
        collect_sorted_rows(df, "trip_id", "pickup_ts")
        for df in split_by_range(trips_df, "pickup_ts", 4)
    ]
    assert len(splits) > 1
    assert [row for split in splits for row in split] == collect_sorted_rows(
        trips_df, "trip_id", "pickup_ts"
    )
    assert (
        sum(len({pickup_ts for _, pickup_ts in split}) for split in splits)
        == len(set(pickup_times)) + 1
    )
