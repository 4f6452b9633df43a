SELECT vendor_id, block_start AS window_start, count(*) AS trip_count,
       min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
FROM $timed_trips
WHERE is_long
GROUP BY ALL
