"""Zone lookups for pickup and dropoff locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.operators.joins import Lookup
from cabtally.sources.tables import read_table

AIRPORT_KIND = "airport"
TRIP_ENDS = ("pickup", "dropoff")


def read_zones(spark: SparkSession, data_dir: str) -> Lookup:
    """Read the zone table as a lookup that is broadcast only if it is small enough."""
    return Lookup.of_stored(read_table(spark, data_dir, "city_zones"))


def with_zones(
    trips: DataFrame, zones: Lookup, *columns: str, ends: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Add `pickup_zone` and `dropoff_zone` structs containing the given zone columns; null for an unknown zone."""
    for end in ends:
        join_key = f"{end}_location_id"
        zone_lookup = zones.select(
            F.col("location_id").alias(join_key),
            F.struct(*columns).alias(f"{end}_zone"),
        )
        trips = zone_lookup.join_to(trips, [join_key], "left")
    return trips


def with_districts(trips: DataFrame, zones: Lookup) -> DataFrame:
    """Add `pickup_district` and `dropoff_district`; null where the zone is unknown or has no district."""
    districts = {f"{end}_district": F.col(f"{end}_zone.district") for end in TRIP_ENDS}
    return (
        with_zones(trips, zones, "district")
        .withColumns(districts)
        .drop("pickup_zone", "dropoff_zone")
    )


def filter_known_zone_trips(trips: DataFrame, zones: Lookup) -> DataFrame:
    """Filter to trips whose pickup and dropoff zones differ and both exist in the lookup."""
    interzone = with_zones(
        trips.where("pickup_location_id != dropoff_location_id"), zones, "location_id"
    )
    return interzone.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL").drop(
        "pickup_zone", "dropoff_zone"
    )
