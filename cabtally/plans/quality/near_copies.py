"""Detect near-duplicates: records that are probably the same trip, resent with slightly different timestamps.

Two trips match if they share a vendor and route and both their pickup and dropoff times are within a
tolerance. A group contains all trips connected transitively through matches.

Matching pairs are never enumerated. Each trip is a point (pickup, dropoff) on a grid with cells one tolerance wide,
so all trips in a cell match, and any other match must be in one of the eight adjacent cells. Groups are the
connected components of the cell graph, where each cell has at most eight edges regardless of its trip count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.functions.times import SECOND, floor_to, to_micros
from cabtally.operators.graphs import connected_components
from cabtally.operators.joins import Lookup
from cabtally.operators.windows import timed_trips
from cabtally.schema import ROUTE_KEY
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import read_table

RIDE_KEY = ("vendor_id", *ROUTE_KEY)
CELL_KEY = ("pickup_cell", "dropoff_cell", *RIDE_KEY)

# (pickup, dropoff) offsets for half of the neighbouring cells. The other half are covered by symmetry.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

CELLS_PER_SLICE = 120


def find_near_duplicate_groups(
    trips: DataFrame, tolerance: timedelta = 30 * SECOND
) -> DataFrame:
    """Return every trip that has a near-duplicate, with its group's ID (the lowest `trip_id`) and size."""
    pickup = F.unix_micros("pickup_ts")
    dropoff = F.unix_micros("dropoff_ts")
    binned_trips = (
        timed_trips(trips)
        .dropna(subset=list(ROUTE_KEY))
        .select(
            "trip_id",
            pickup,
            dropoff,
            floor_to(pickup, tolerance),
            floor_to(dropoff, tolerance),
            *RIDE_KEY,
        )
        .toDF("trip_id", "pickup", "dropoff", *CELL_KEY)
    )
    cells = Lookup.of(_get_candidate_cells(binned_trips, tolerance))
    candidate_trips = materialize(
        cells.select(*CELL_KEY, "cell_id").join_to(binned_trips, CELL_KEY)
    )
    components = connected_components(
        _find_linked_cells(candidate_trips, to_micros(tolerance))
    )

    labelled_cells = cells.table.join(
        components.withColumnRenamed("node", "cell_id"), "cell_id", "left"
    )
    groups = materialize(
        labelled_cells.select(
            "cell_id", "trips", F.coalesce("component", "cell_id").alias("group_id")
        )
    )
    group_sizes = (
        groups.groupBy("group_id")
        .agg(F.sum("trips").alias("group_size"))
        .where("group_size > 1")
    )
    matched_cells = cells.no_larger(group_sizes).join_to(groups, ["group_id"])
    return (
        cells.no_larger(matched_cells)
        .join_to(candidate_trips, ["cell_id"])
        .select("trip_id", "group_id", "group_size")
    )


def _get_candidate_cells(binned_trips: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return cells identified by their lowest `trip_id`, pruning single-trip cells with no other pickup nearby.

    Cells are compared within time slices, so cells at a slice boundary are always kept.
    """
    time_slice = CELLS_PER_SLICE * tolerance
    pickup_window = Window.partitionBy("slice", *RIDE_KEY).orderBy("pickup_cell")
    previous_cell = F.coalesce(
        F.lag("pickup_cell").over(pickup_window), F.col("slice") - to_micros(tolerance)
    )
    next_cell = F.coalesce(
        F.lead("pickup_cell").over(pickup_window),
        F.col("slice") + to_micros(time_slice),
    )
    return (
        binned_trips.groupBy(*CELL_KEY)
        .agg(F.min("trip_id").alias("cell_id"), F.count("*").alias("trips"))
        .withColumn("slice", floor_to(F.col("pickup_cell"), time_slice))
        .withColumn(
            "clearance",
            F.least(
                F.col("pickup_cell") - previous_cell, next_cell - F.col("pickup_cell")
            ),
        )
        .where(f"trips > 1 OR clearance <= {to_micros(tolerance)}")
        .drop("slice", "clearance")
    )


def _find_linked_cells(candidate_trips: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return the ID pairs of neighbouring cells linked by at least one pair of matching trips.

    Trips are aggregated by cell and pickup time, and each resulting point probes the neighbouring cells at its
    pickup time plus the tolerance. A running min and max give the target cell's dropoff range up to that time.
    Only the bound closest to the probing cell determines whether there is a match.
    """
    offsets_sql = ", ".join(
        f"{dx * tolerance_micros}L, {dy * tolerance_micros}L"
        for dx, dy in ((0, 0), *NEIGHBOUR_OFFSETS)
    )
    is_own_cell = F.expr("across = 0 AND up = 0")
    target_cell_window = Window.partitionBy(
        F.expr("pickup_cell + across"), F.expr("dropoff_cell + up"), *RIDE_KEY
    )
    running_window = target_cell_window.orderBy(
        F.col("pickup") + F.when(is_own_cell, 0).otherwise(tolerance_micros)
    )
    target_cell_stats = {
        "host_id": F.min(F.when(is_own_cell, F.col("cell_id"))).over(running_window),
        "lowest": F.min(F.when(is_own_cell, F.col("first_dropoff"))).over(
            running_window
        ),
        "highest": F.max(F.when(is_own_cell, F.col("last_dropoff"))).over(
            running_window
        ),
    }
    return (
        candidate_trips.groupBy(*CELL_KEY, "cell_id", "pickup")
        .agg(
            F.min("dropoff").alias("first_dropoff"),
            F.max("dropoff").alias("last_dropoff"),
        )
        .selectExpr(
            "*", f"stack({1 + len(NEIGHBOUR_OFFSETS)}, {offsets_sql}) AS (across, up)"
        )
        .withColumns(target_cell_stats)
        .where(
            f"host_id != cell_id AND lowest <= last_dropoff + {tolerance_micros} AND highest >= first_dropoff - {tolerance_micros}"
        )
        .selectExpr("cell_id AS one", "host_id AS other")
    )


def near_duplicate_trip_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group archived trips with the same vendor and route whose timestamps match within 30 seconds."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "trips"))
