WITH durations AS (SELECT unnest([10, 20, 30, 60]) AS min_minutes),
     lengths AS (SELECT *, unnest([1, 3, 6]) AS window_hours FROM durations),
     settings AS (SELECT *, unnest([3, 5, 10]) AS min_trips FROM lengths),
     windows AS (
         SELECT min_minutes, window_hours, min_trips, vendor_id, count(*) AS n
         FROM settings
         JOIN $timed_trips ON micros >= min_minutes * 60000000::BIGINT
         GROUP BY min_minutes, window_hours, min_trips, vendor_id, time_bucket(to_hours(window_hours), pickup_ts)
         HAVING n >= min_trips
     )
SELECT min_minutes, window_hours, min_trips, count(n) AS reported_windows,
       count(DISTINCT vendor_id) AS reported_vendors, coalesce(sum(n), 0)::BIGINT AS reported_trips
FROM settings
LEFT JOIN windows USING (min_minutes, window_hours, min_trips)
GROUP BY ALL
