WITH RECURSIVE legs AS MATERIALIZED (
    SELECT pickup_location_id AS origin, dropoff_location_id AS target,
           list_sort(list(duration_seconds))[(count(*) + 1) // 2] AS cost
    FROM $routed_trips
    WHERE duration_seconds >= 60 AND origin != target
      AND origin IN (SELECT location_id FROM city_zones) AND target IN (SELECT location_id FROM city_zones)
    GROUP BY origin, target
    HAVING count(*) >= 3
), paths AS (
    SELECT location_id AS airport_location_id, location_id, 0::BIGINT AS travel_seconds, 0 AS leg_count
    FROM city_zones
    WHERE zone_kind = 'airport'
    UNION ALL
    SELECT airport_location_id, target, min(travel_seconds + cost), leg_count + 1
    FROM paths
    JOIN legs ON origin = location_id
    WHERE leg_count < (SELECT count(*) FROM city_zones)
    GROUP BY airport_location_id, target, leg_count
)
SELECT *
FROM paths
QUALIFY row_number() OVER (PARTITION BY airport_location_id, location_id ORDER BY travel_seconds, leg_count) = 1
