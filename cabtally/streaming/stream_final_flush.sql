SELECT vendor_id, block_start AS window_start, min(pickup_ts)::DATE AS trip_day, count(*) AS trip_count,
       min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
FROM $timed_messages
WHERE is_long
GROUP BY vendor_id, block_start
HAVING count(*) >= 5
