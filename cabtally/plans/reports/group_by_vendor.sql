SELECT vendor_id, count(*) AS trip_count, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
FROM $timed_trips
GROUP BY ALL
