WITH breaks AS (
    SELECT *, lag(window_start) OVER (PARTITION BY vendor_id ORDER BY window_start)
                  IS DISTINCT FROM window_start - INTERVAL 3 HOUR AS is_first
    FROM $having_min_trips
), numbered AS (
    SELECT *, sum(is_first::INTEGER) OVER (PARTITION BY vendor_id ORDER BY window_start) AS streak FROM breaks
)
SELECT vendor_id, min(window_start) AS streak_start, max(window_start) + INTERVAL 3 HOUR AS streak_end,
       count(*) AS window_count, sum(trip_count)::BIGINT AS trip_count, max(trip_count) AS peak_trip_count,
       max(last_dropoff_ts) AS last_dropoff_ts
FROM numbered
GROUP BY vendor_id, streak
