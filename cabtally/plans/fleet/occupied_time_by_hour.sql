SELECT vendor_id, window_start, count(*) AS active_trips, count(*) FILTER (window_start = hour_start) AS started_trips,
       sum(epoch_us(least(dropoff_ts, window_start + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_ts, window_start)))
           / 1e6 AS occupied_seconds
FROM (
    SELECT *, unnest(range(hour_start, dropoff_ts, INTERVAL 1 HOUR)) AS window_start
    FROM $timed_trips
    WHERE micros BETWEEN 1 AND 86400000000
)
GROUP BY ALL
