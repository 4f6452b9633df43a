SELECT hour_start AS window_start, a.district AS pickup_district, b.district AS dropoff_district,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_total
FROM $timed_messages
LEFT JOIN city_zones a ON a.location_id = pickup_location_id
LEFT JOIN city_zones b ON b.location_id = dropoff_location_id
WHERE is_airport
GROUP BY ALL
