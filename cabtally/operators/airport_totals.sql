-- The airport figures of each vendor and hour.
SELECT vendor_id, hour_start AS window_start, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts,
       sum(passenger_count)::BIGINT AS passenger_total, count(*) AS trip_count
FROM $timed_trips
WHERE is_airport
GROUP BY ALL
