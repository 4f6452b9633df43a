SELECT vendor_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS trip_count,
       min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, pickup_ts) - to_minutes(unnest(range(0, 180, 30))) AS window_start
    FROM $timed_messages
    WHERE is_long
)
GROUP BY ALL
HAVING count(*) >= 5
