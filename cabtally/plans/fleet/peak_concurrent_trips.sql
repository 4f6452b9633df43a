WITH events AS (
    SELECT vendor_id, unnest([pickup_ts, dropoff_ts]) AS instant, unnest([1, -1]) AS change
    FROM $timed_trips
    WHERE micros > 0
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY vendor_id ORDER BY instant) AS under_way FROM events
)
SELECT vendor_id, instant::DATE AS trip_day, count(*) AS pickup_count, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_ts
FROM levels
WHERE change = 1
GROUP BY ALL
