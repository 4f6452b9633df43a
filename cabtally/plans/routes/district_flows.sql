SELECT pickup_ts::DATE AS trip_day, a.district AS pickup_district, b.district AS dropoff_district,
       count(*) AS trip_count, count(*) FILTER (is_long) AS long_trips,
       sum(if(is_airport, passenger_count, 0))::BIGINT AS airport_passengers
FROM $timed_trips
LEFT JOIN city_zones a ON a.location_id = pickup_location_id
LEFT JOIN city_zones b ON b.location_id = dropoff_location_id
GROUP BY ALL
