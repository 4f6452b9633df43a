"""Rank trip destinations with PageRank over each vendor's zone graph.

Trips are first counted per vendor and route, so graph size does not grow with the trip count. Graphs within the size
limit are each ranked in a single task, in parallel across vendors. Larger graphs are ranked with iterative joins.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators import small_graphs
from cabtally.operators.joins import Lookup
from cabtally.schema import ROUTE_KEY
from cabtally.sources.scratch import IterationStore, materialize
from cabtally.sources.tables import read_table

# Maximum routes per vendor to process in a single task, which needs tens of megabytes of memory at this limit.
ROUTES_PER_TASK = 1_000_000

VENDOR_ZONE_KEY = ("vendor_id", "location_id")
RANK_SCHEMA = "vendor_id int, location_id int, arrival_count bigint, flow_rank double"


def compute_zone_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank and arrival count of every zone in each vendor's trip graph."""
    if not (0 < damping < 1 and 1e-14 <= tolerance < 1):
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance between 1e-14 and 1"
        )
    routed_df = trips.dropna(subset=["vendor_id", *ROUTE_KEY])
    edges_df = materialize(
        routed_df.groupBy("vendor_id", *ROUTE_KEY).agg(F.count("*").alias("trips"))
    )

    large_vendors_df = (
        edges_df.groupBy("vendor_id")
        .count()
        .where(F.col("count") > ROUTES_PER_TASK)
        .select("vendor_id")
    )
    if large_vendors_df.isEmpty():
        return _rank_with_pandas(edges_df, damping, tolerance)
    large_vendor_lookup = Lookup.of(large_vendors_df)
    small_graphs_df, large_graphs_df = (
        large_vendor_lookup.join_to(edges_df, ["vendor_id"], join_type)
        for join_type in ("anti", "semi")
    )
    return _rank_with_pandas(small_graphs_df, damping, tolerance).unionByName(
        _rank_with_joins(large_graphs_df, damping, tolerance)
    )


def _rank_with_pandas(
    edges_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    return edges_df.groupBy("vendor_id").applyInPandas(
        lambda vendor_pdf: small_graphs.rank_zones(vendor_pdf, damping, tolerance),
        RANK_SCHEMA,
    )


def _rank_with_joins(
    edges_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank as normalized expected visits of random walks, one per zone, that stop rather than teleport."""
    edges_df = edges_df.withColumnsRenamed(
        {"pickup_location_id": "location_id", "dropoff_location_id": "target"}
    )
    out_degrees = Lookup.of(
        edges_df.groupBy(*VENDOR_ZONE_KEY).agg(F.sum("trips").alias("departures"))
    )
    transition_prob = F.col("trips") / F.col("departures") * damping
    transitions_df = materialize(
        out_degrees.join_to(edges_df, VENDOR_ZONE_KEY).select(
            *VENDOR_ZONE_KEY, "target", transition_prob.alias("chance")
        )
    )
    initial_visits = Lookup.of(
        edges_df.selectExpr(
            "vendor_id",
            "stack(2, location_id, 0L, target, trips) AS (location_id, arrivals)",
        )
        .groupBy(*VENDOR_ZONE_KEY)
        .agg(F.sum("arrivals").alias("arrival_count"), F.lit(1.0).alias("visits"))
    )

    visits = initial_visits.select("*", F.col("visits").alias("latest"))
    iteration_store = IterationStore()
    for _ in range(math.ceil(math.log(tolerance, damping))):
        contributions_df = visits.join_to(transitions_df, VENDOR_ZONE_KEY).selectExpr(
            "vendor_id",
            "target",
            "0L",
            "latest * chance AS visits",
            "latest * chance AS latest",
        )
        updated_visits = (
            visits.table.withColumn("latest", F.lit(0.0))
            .union(contributions_df)
            .groupBy(*VENDOR_ZONE_KEY)
        )
        updated_visits = updated_visits.sum("arrival_count", "visits", "latest").toDF(
            *visits.table.columns
        )
        visits = initial_visits.no_larger(iteration_store.materialize(updated_visits))
        if visits.table.where(F.col("latest") > tolerance).isEmpty():
            break

    vendor_totals = Lookup.of(
        visits.table.groupBy("vendor_id").agg(F.sum("visits").alias("all_visits"))
    )
    visits_with_total_df = vendor_totals.join_to(visits.table, ["vendor_id"])
    return visits_with_total_df.selectExpr(
        *VENDOR_ZONE_KEY, "arrival_count", "visits / all_visits AS flow_rank"
    )


def zone_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each vendor's zones by weighted PageRank over the archived trips."""
    return compute_zone_pagerank(read_table(spark, sf_dir, "trips"))
