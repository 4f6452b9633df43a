"""Group the city's zones into service areas using modularity-based community detection.

Trips are aggregated into weighted edges between known zones, and the zone-to-area assignment is refined iteratively.
Each iteration finds the best move for every zone and the best merge for every area. Changes that improve modularity
individually may reduce it when combined, so several subsets are scored in one aggregation and the best is applied.
The best single change is always a candidate, so an iteration gains at least as much as that change would.

The surplus between two sets of zones is their observed fraction of all traffic minus the fraction expected by chance.
Modularity increases by twice that surplus when the sets are merged, and decreases by the same amount when split.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.operators.zones import filter_known_zone_trips, read_zones, with_districts
from cabtally.schema import ROUTE_KEY
from cabtally.sources.scratch import IterationStore, materialize
from cabtally.sources.tables import read_table

# Areas are labelled by a zone ID. A new singleton area adds a multiple of this so it cannot collide with any zone ID.
SPARE_LABEL_OFFSET = 2**32

# A candidate applies the changes whose gain exceeds one of these fractions of the best gain for that change type.
GAIN_FRACTIONS = (1 / 2, 1 / 8, 0)

# Round scores so that floating-point summation order never breaks a tie between equally good assignments.
SCORE_DIGITS = 10


def detect_service_areas(
    trips_df: DataFrame, zones: Lookup, min_gain: float = 1e-6
) -> DataFrame:
    """Cluster the zones that have traffic into areas, each labelled by its lowest `location_id`.

    The search starts from singleton areas and stops when an iteration would improve modularity by at most `min_gain`.
    At that point no single zone move or area merge gains more than that. If grouping by district still scores
    higher, the search restarts from the districts.
    """
    route_counts_df = trips_df.groupBy(*ROUTE_KEY).agg(F.count("*").alias("trips"))
    symmetric_edges_expr = (
        "stack(2, pickup_location_id, pickup_district, dropoff_location_id, "
        "dropoff_location_id, dropoff_district, pickup_location_id) AS (location_id, district, neighbour)"
    )
    edges_df = materialize(
        with_districts(
            filter_known_zone_trips(route_counts_df, zones), zones
        ).selectExpr(symmetric_edges_expr, "trips")
    )
    total_degree = edges_df.agg(F.sum("trips")).first()[0]
    zone_districts_df = edges_df.groupBy(
        "location_id", F.struct("district").alias("area")
    ).agg(F.sum("trips").alias("trip_count"))

    district_areas = Lookup.of(_label_by_min_zone_id(Lookup.of(zone_districts_df)))
    if not total_degree:
        return district_areas.table.withColumnRenamed("area", "area_id")
    singleton_areas = district_areas.select(
        "location_id", "trip_count", F.col("location_id").alias("area")
    )
    modularity, areas = _optimize_modularity(
        edges_df, singleton_areas, total_degree, min_gain
    )
    (district_modularity,) = _compute_modularities(
        edges_df,
        district_areas.select("location_id", F.array("area").alias("areas")),
        total_degree,
    )
    if modularity < district_modularity:
        _, areas = _optimize_modularity(
            edges_df, district_areas, total_degree, min_gain
        )
    return _label_by_min_zone_id(areas).withColumnRenamed("area", "area_id")


def _optimize_modularity(
    edges_df: DataFrame, areas: Lookup, total_degree: int, min_gain: float
) -> tuple[float, Lookup]:
    """Refine the initial `areas` until convergence and return the final modularity and assignment."""
    iteration_store = IterationStore()
    label_offset = 0
    while True:
        label_offset += SPARE_LABEL_OFFSET
        best_changes = Lookup.of_stored(
            iteration_store.materialize(
                _find_best_changes(edges_df, areas, total_degree, label_offset)
            )
        )
        candidates = best_changes.select(
            "location_id",
            "trip_count",
            _build_candidate_assignments(best_changes.table).alias("areas"),
        )
        scores = _compute_modularities(edges_df, candidates, total_degree)
        selected_index = (
            scores.index(max(scores)) if max(scores) - scores[0] > min_gain else 0
        )
        areas = candidates.select(
            "location_id", "trip_count", F.get("areas", selected_index).alias("area")
        )
        if selected_index == 0:
            return scores[0], areas


def _label_by_min_zone_id(areas: Lookup) -> DataFrame:
    labels = areas.no_larger(
        areas.table.groupBy("area").agg(F.min("location_id").alias("name"))
    )
    labelled_df = labels.join_to(areas.table, ["area"])
    return labelled_df.selectExpr(
        "bigint(location_id) AS location_id", "trip_count", "bigint(name) AS area"
    )


def _find_best_changes(
    edges_df: DataFrame, areas: Lookup, total_degree: int, label_offset: int
) -> DataFrame:
    """Return each zone's best `move` and its area's best `merger`, if any, as structs of `gain` and `target` area."""

    def modularity_gain(
        edge_weight: Column, source_degree: Column, other_degree: Column
    ) -> Column:
        return 2 * (
            edge_weight / total_degree
            - (source_degree / total_degree) * (other_degree / total_degree)
        )

    def build_change(gain: Column, target: Column) -> Column:
        return F.struct(gain.alias("gain"), target.alias("target"))

    area_degrees = areas.no_larger(
        areas.table.groupBy("area").agg(F.sum("trip_count").alias("area_trips"))
    )
    zone_areas = areas.no_larger(area_degrees.join_to(areas.table, ["area"]))
    target_aliases = {
        "location_id": "neighbour",
        "area": "target",
        "area_trips": "target_trips",
    }
    targets = zone_areas.select(
        *[F.col(name).alias(alias) for name, alias in target_aliases.items()]
    )
    zone_area_edges = targets.join_to(edges_df, ["neighbour"]).groupBy(
        "location_id", "target", "target_trips"
    )
    zone_area_edges = zone_areas.join_to(
        zone_area_edges.agg(F.sum("trips").alias("trips")), ["location_id"]
    )

    weight, zone_degree, area_degree, target_degree = map(
        F.col, ("trips", "trip_count", "area_trips", "target_trips")
    )
    target = F.col("target")
    is_current_area = F.col("target") == F.col("area")
    singleton_move = build_change(F.lit(0.0), F.col("location_id") + label_offset)
    best_move = F.greatest(
        F.max(
            F.when(
                ~is_current_area,
                build_change(
                    modularity_gain(weight, zone_degree, target_degree), target
                ),
            )
        ),
        singleton_move,
    )
    removal_cost = modularity_gain(
        F.sum(F.when(is_current_area, weight).otherwise(0)),
        zone_degree,
        area_degree - zone_degree,
    )
    moves_df = zone_area_edges.groupBy(
        "location_id", "trip_count", "area", "area_trips"
    ).agg(
        build_change(best_move["gain"] - removal_cost, best_move["target"]).alias(
            "move"
        )
    )
    merges_df = (
        zone_area_edges.where("target < area")
        .groupBy("area", "area_trips", "target", "target_trips")
        .agg(
            build_change(
                modularity_gain(F.sum(weight), area_degree, target_degree), target
            ).alias("merger")
        )
        .groupBy("area")
        .agg(F.max("merger").alias("merger"))
    )
    return areas.no_larger(merges_df).join_to(moves_df, ["area"], "left")


def _build_candidate_assignments(changes_df: DataFrame) -> Column:
    """Build an array of each zone's area under every candidate subset of changes, with the current area first."""
    key_col_by_type = {"move": "location_id", "merger": "area"}
    top_changes = changes_df.agg(
        *[
            F.max(F.struct(f"{change_type}.gain", key_col))
            for change_type, key_col in key_col_by_type.items()
        ]
    ).first()
    candidates = [F.col("area")]
    for (change_type, key_col), (best_gain, best_key) in zip(
        key_col_by_type.items(), top_changes
    ):
        if best_gain is not None and best_gain > 0:
            gain_conditions = [
                F.col(f"{change_type}.gain") > fraction * best_gain
                for fraction in GAIN_FRACTIONS
            ]
            # Also try moves in one label direction only, so neighbours targeting each other's area do not just swap.
            targets_lower_label = F.col(f"{change_type}.target") < F.col("area")
            conditions = [
                F.col(key_col) == best_key,
                *gain_conditions,
                gain_conditions[-1] & targets_lower_label,
                gain_conditions[-1] & ~targets_lower_label,
            ]
            candidates += [
                F.when(condition, F.col(f"{change_type}.target")).otherwise(
                    F.col("area")
                )
                for condition in conditions
            ]
    return F.array(*candidates)


def _compute_modularities(
    edges_df: DataFrame, candidates: Lookup, total_degree: int
) -> list[float]:
    """Compute the modularity of each candidate assignment."""
    source_areas = candidates.select("location_id", "areas")
    neighbour_areas = candidates.select(
        F.col("location_id").alias("neighbour"), F.col("areas").alias("areas_across")
    )
    intra_area_fraction = (
        F.sum(F.expr("IF(area = areas_across[division], trips, 0)")) / total_degree
    )
    scores_df = (
        neighbour_areas.join_to(
            source_areas.join_to(edges_df, ["location_id"]), ["neighbour"]
        )
        .select(
            "trips", "areas_across", F.posexplode("areas").alias("division", "area")
        )
        .groupBy("division", "area")
        .agg(
            (intra_area_fraction - F.pow(F.sum("trips") / total_degree, 2)).alias(
                "surplus"
            )
        )
        .groupBy("division")
        .agg(F.round(F.sum("surplus"), SCORE_DIGITS))
    )
    return [score for _, score in sorted(scores_df.collect())]


def zone_service_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the city's zones into service areas by optimizing modularity over the archived trips."""
    return detect_service_areas(
        read_table(spark, sf_dir, "trips"), read_zones(spark, sf_dir)
    )
