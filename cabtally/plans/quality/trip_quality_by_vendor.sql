SELECT vendor_id, count(*) AS trip_count,
       count(*) FILTER (faults[1]) AS missing_times, count(*) FILTER (faults[2]) AS missing_airport_fields,
       count(*) FILTER (faults[3]) AS nonpositive_duration, count(*) FILTER (faults[4]) AS over_six_hours,
       count(*) FILTER (faults[5]) AS odd_passengers, count(*) FILTER (faults[6]) AS bad_distance,
       count(*) FILTER (faults[7]) AS odd_flag, count(*) FILTER (faults[8]) AS unknown_zone,
       count(*) FILTER (NOT list_bool_or(faults)) AS clean_count
FROM (
    SELECT vendor_id,
           [micros IS NULL, rate_code_id IS NULL OR passenger_count IS NULL, micros <= 0, micros > 21600000000,
            passenger_count < 1 OR passenger_count > 9,
            trip_distance IS NULL OR NOT isfinite(trip_distance) OR trip_distance <= 0,
            coalesce(store_and_fwd_flag, '') NOT IN ('Y', 'N'),
            a.location_id IS NULL OR b.location_id IS NULL] AS faults
    FROM $utc_trips
    LEFT JOIN city_zones a ON a.location_id = pickup_location_id
    LEFT JOIN city_zones b ON b.location_id = dropoff_location_id
)
GROUP BY vendor_id
