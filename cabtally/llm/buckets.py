"""Find edges within hash buckets of any size, without materializing all pairs or sending a whole bucket to one task.

Large buckets are split into slices, and each pair of slices forms a *tile*. A task holds a bounded number of tiles
at a time and emits only a spanning forest of their edges, which is at most one edge per row.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.shipping import register_pickle_by_value
from cabtally.operators.graphs import connected_components
from cabtally.operators.joins import Lookup

register_pickle_by_value(__name__)


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for each i."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, nodes: np.ndarray) -> np.ndarray:
        """Return a 2 x N matrix of edges from each node to its root, excluding self-loops."""
        edges = np.stack([nodes, nodes[self.roots]])
        return edges[:, edges[0] != edges[1]]


def replicate_to_tiles(
    df: DataFrame, slice_id: Column, n_partners: Column
) -> DataFrame:
    """Replicate each row to every `tile` that pairs its slice with one of its bucket's first `n_partners` slices."""
    paired = df.select(
        "*",
        slice_id.alias("slice"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    tile = F.xxhash64(
        "bucket", F.least("slice", "partner"), F.greatest("slice", "partner")
    )
    return paired.select(*df.columns, tile.alias("tile"))


def find_edges_in_tiles(
    df: DataFrame, find_edges: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Apply `find_edges` to batches of complete tiles, sorted by `tile`, and return the edges (`one`, `other`)."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            src, dst = find_edges(tiles)
            yield pa.record_batch({"one": src, "other": dst})

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, "one bigint, other bigint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of complete tiles, buffering each batch's last tile because it may continue in the next batch."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        tile_ids = table["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending_batches = table.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the smallest `node` in each row's connected component. Isolated nodes map to themselves."""
    joined = Lookup.of(connected_components(edges)).join_to(df, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def with_duplicate_classes(df: DataFrame) -> DataFrame:
    """Replace `component` with `class_id` (its smallest `doc_id`), `class_size` (its row count) and a `kept` flag."""
    class_stats = df.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return (
        Lookup.of(class_stats.where("class_size > 1"))
        .join_to(df, ["component"], "left")
        .withColumns(
            {
                "class_id": F.coalesce("class_id", "doc_id"),
                "class_size": F.coalesce("class_size", F.lit(1)),
            }
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
        .drop("component")
    )
