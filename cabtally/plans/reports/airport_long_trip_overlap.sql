SELECT *, CASE WHEN long_trips < 5 THEN 'airport' WHEN airport_hours = 0 THEN 'long_trip' ELSE 'both' END AS reported_in
FROM (
    SELECT vendor_id, block_start AS window_start, count(*) FILTER (is_long) AS long_trips,
           (count(DISTINCT hour_start) FILTER (is_airport))::INTEGER AS airport_hours,
           sum(if(is_airport, passenger_count, 0))::BIGINT AS airport_passengers,
           count(*) FILTER (is_long AND is_airport) AS long_airport_trips
    FROM $timed_trips
    GROUP BY ALL
)
WHERE long_trips >= 5 OR airport_hours > 0
