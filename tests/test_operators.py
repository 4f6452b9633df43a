"""Test the shared operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabtally.operators import literal_blocks
from cabtally.operators.graphs import connected_components, find_roots, shortest_paths
from cabtally.operators.joins import BROADCAST_BYTES, Lookup
from cabtally.operators.literal_count import literal_totals
from cabtally.operators.ordering import with_preceding_max, with_preceding_sum
from cabtally.plans.quality.near_copies import find_near_duplicate_groups
from cabtally.sources import files
from cabtally.sources.scratch import IterationStore, shared_folder
from tests.builders import at, make_df, collect_sorted_rows, trip

MICROS_PER_MINUTE = 60_000_000


def table(spark, rows, columns):
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns.split()))


def is_long(start, end):
    return end > start and (end - start) // MICROS_PER_MINUTE % 60 >= 20


def compute_literal_count(spans):
    """Return the final (start, end, count) after processing trips sequentially in literal counting mode."""
    start = end = count = 0
    for pickup, dropoff in spans:
        if not is_long(start, end):
            start = pickup
            end = dropoff
            count = int(is_long(pickup, dropoff))
        elif is_long(pickup, dropoff):
            start = min(start, pickup)
            end = max(end, dropoff)
            count = count + 1
    return start, end, count


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


@settings(max_examples=300, deadline=None, database=None)
@given(
    trips=st.lists(
        st.tuples(
            st.sampled_from([1, 2, 2, 2, 2, 3]),
            st.integers(0, 179),
            st.one_of(st.integers(20, 59), st.integers(20, 59), st.integers(-30, 19)),
            st.sampled_from([0, 0, 0, 1, 2]),
        ),
        min_size=1,
        max_size=90,
    ),
    batch_size=st.integers(1, 25),
    blocks_per_batch=st.integers(1, 5),
    in_pickup_order=st.booleans(),
)
def test_blockwise_fold_matches_sequential_fold(
    trips, batch_size, blocks_per_batch, in_pickup_order
):
    spans = [
        (
            key,
            start * MICROS_PER_MINUTE,
            (start + minutes + 60 * hours) * MICROS_PER_MINUTE,
        )
        for key, start, minutes, hours in trips
    ]
    spans.sort(key=None if in_pickup_order else lambda span: span[0])
    rows = [(*span, int(is_long(*span[1:])), i) for i, span in enumerate(spans)]
    input_table = pa.table(
        list(map(list, zip(*rows))), ["key", *literal_blocks.STATE, "serial"]
    )
    blocks = pa.Table.from_batches(
        literal_blocks.summarise(
            input_table.to_batches(batch_size), ["key"], 20 * MICROS_PER_MINUTE
        )
    )
    result_batches = literal_blocks.chain(
        blocks.combine_chunks().to_batches(blocks_per_batch),
        ["key"],
        20 * MICROS_PER_MINUTE,
    )
    keys = sorted({span[0] for span in spans})
    expected = [
        (key, *compute_literal_count(span[1:] for span in spans if span[0] == key))
        for key in keys
    ]
    assert [
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    ] == expected


def test_literal_totals_handles_large_window_where_every_trip_extends_span(spark):
    num_trips = 100_000
    step = 180 * MICROS_PER_MINUTE // num_trips
    trips = spark.range(num_trips).selectExpr(
        "1 AS vendor_id",
        f"timestamp_micros(id * {step}) AS pickup_ts",
        f"timestamp_micros(id * {step} + {25 * MICROS_PER_MINUTE}) AS dropoff_ts",
    )
    result = literal_totals(trips).select(
        F.unix_micros("first_pickup_ts"), F.unix_micros("last_dropoff_ts"), "total"
    )
    assert collect_sorted_rows(result) == [
        compute_literal_count(
            (i * step, i * step + 25 * MICROS_PER_MINUTE) for i in range(num_trips)
        )
    ]


def test_lookup_broadcast_threshold_uses_in_memory_size(spark):
    def make_lookup(length):
        return Lookup.of(
            spark.range(100).selectExpr(
                "id AS key", f"struct(repeat('x', {length}) AS name) AS zone"
            )
        )

    assert make_lookup(1000).is_small
    assert not make_lookup(BROADCAST_BYTES // 100).is_small


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    df = spark.range(300, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup = spark.range(100).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        Lookup.of(lookup).join_to(df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("keys", "kind"), [(20, "bigint"), (200, "bigint"), (20, "int")]
)
def test_selective_join_matches_plain_join_with_and_without_prefilter(
    spark, as_if_huge, how, keys, kind
):
    df = spark.range(300, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup = spark.range(keys).selectExpr(f"{kind}(id) AS key", "-id AS value")
    assert collect_sorted_rows(
        Lookup.of(lookup).join_to_few(df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


def test_selective_join_avoids_shuffling_most_unmatched_rows(spark, as_if_huge):
    def count_rows_in_two_largest_partitions(joined_df):
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in collect_sorted_rows(
                joined_df.select(F.spark_partition_id(), "value")
            )
        )
        return sum(count for _, count in partition_sizes.most_common(2))

    df = spark.range(2000, numPartitions=2)
    lookup = Lookup.of(spark.range(10).selectExpr("id", "-id AS value"))
    assert (
        count_rows_in_two_largest_partitions(lookup.join_to_few(df, ["id"], "left"))
        > 1800
    )
    assert (
        count_rows_in_two_largest_partitions(lookup.join_to(df, ["id"], "left")) < 1000
    )


@pytest.mark.parametrize("key", ["7L", "bigint(NULL)"])
def test_salted_join_distributes_identical_rows_across_partitions(
    spark, as_if_huge, key
):
    df = spark.range(640, numPartitions=32).selectExpr(f"{key} AS key")
    joined_df = Lookup.of(
        spark.range(100).selectExpr("id AS key", "id AS value")
    ).join_to(df, ["key"], "left")
    assert (
        max(
            Counter(
                collect_sorted_rows(joined_df.select(F.spark_partition_id(), "value"))
            ).values()
        )
        < 320
    )


def test_preceding_max_carries_across_blocks_within_each_group(spark, as_if_huge):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(position + 1))
        for position in range(300)
    ]
    expected = [
        (*row, max((v for key, _, v in rows[: row[1]] if key == row[0]), default=None))
        for row in rows
    ]
    result = with_preceding_max(
        table(spark, rows, "key place value"), ["key"], ["place"], "value", "most"
    )
    assert collect_sorted_rows(result) == sorted(expected)


def test_preceding_sum_carries_across_blocks_within_each_group(spark, as_if_huge):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(100)) for position in range(300)
    ]
    expected = [
        (*row, sum(value for key, _, value in rows[: row[1]] if key == row[0]))
        for row in rows
    ]
    result = with_preceding_sum(
        table(spark, rows, "key place value"), ["key"], ["place"], "value", "before"
    )
    assert collect_sorted_rows(result) == sorted(expected)


def test_iteration_store_retains_only_latest_iteration(spark):
    store = IterationStore()
    first_df = store.materialize(spark.range(3))
    first_files = first_df.inputFiles()
    assert collect_sorted_rows(
        store.materialize(first_df.selectExpr("id + 1 AS id"))
    ) == [(1,), (2,), (3,)]
    assert first_files and not any(files.exists(spark, path) for path in first_files)


def test_find_roots_returns_root_and_depths_for_long_path(spark):
    path = random.Random(2).sample(range(1000), 70)
    roots = find_roots(table(spark, list(pairwise(path)), "parent node"))
    assert collect_sorted_rows(roots.table, "depth", "node", "root") == [
        (depth, path[depth], path[0]) for depth in range(1, 70)
    ]


def test_connected_components_of_path_star_and_cycle(spark):
    path = pairwise(random.Random(3).sample(range(40), 40))
    star = [(99, leaf) for leaf in range(50, 60)]
    edges = [*path, *star, (70, 71), (71, 72), (72, 70), (80, 80)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(table(spark, edges, "one other")), "node", "component"
        )
        == expected
    )


def test_shortest_paths_minimize_cost_and_break_ties_by_hop_count(spark):
    edges = [(node, node + 1, 1) for node in range(10)] + [
        (0, 10, 11),
        (0, 2, 2),
        (10, 0, 1),
        (20, 0, 1),
    ]
    paths = shortest_paths(
        table(spark, [0], "source"), table(spark, edges, "node next_node leg_cost")
    )
    assert collect_sorted_rows(paths, "node", "cost", "legs") == [
        (node, node, node - (node >= 2)) for node in range(11)
    ]


def test_near_duplicate_groups_equal_transitive_closure_of_matching_pairs(spark):
    rng = random.Random(4)
    points = dict(
        enumerate(
            (
                (rng.randrange(3300, 3900, 5), rng.randrange(0, 600, 5))
                for _ in range(220)
            ),
            1,
        )
    )
    matching_pairs = [
        (a, b)
        for a, b in combinations(points, 2)
        if all(abs(x - y) <= 30 for x, y in zip(points[a], points[b]))
    ]
    expected = [
        (node, min(group), len(group))
        for node, group in find_connected_components(points, matching_pairs).items()
        if len(group) > 1
    ]
    trips = [
        trip(
            at("00:00") + timedelta(seconds=pickup),
            dropoff_ts=at("02:00") + timedelta(seconds=dropoff),
        )
        for pickup, dropoff in points.values()
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_df(spark, trips)))
        == expected
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=cluster_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
