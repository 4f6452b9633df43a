WITH airports AS (SELECT location_id FROM city_zones WHERE zone_kind = 'airport')
SELECT vendor_id, count(*) FILTER (has_rate AND touches) AS rate_and_zone,
       count(*) FILTER (has_rate AND NOT touches) AS rate_only,
       count(*) FILTER (touches AND NOT has_rate) AS zone_only,
       count(*) FILTER (NOT touches AND NOT has_rate) AS neither_count,
       sum(if(touches AND NOT has_rate AND passenger_count >= 2, passenger_count, 0))::BIGINT AS missed_passengers
FROM (
    SELECT *, coalesce(rate_code_id = 2, false) AS has_rate,
           coalesce(pickup_location_id IN (FROM airports) OR dropoff_location_id IN (FROM airports), false) AS touches
    FROM trips
    WHERE vendor_id IS NOT NULL
)
GROUP BY vendor_id
