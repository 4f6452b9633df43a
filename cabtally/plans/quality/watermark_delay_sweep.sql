WITH reports AS (SELECT unnest(['airport', 'long_trip']) AS report_name),
     settings AS (SELECT *, unnest([0, 1, 5, 15, 60, 180, 1440, 4320]) AS delay_minutes FROM reports)
SELECT report_name, delay_minutes, count(message_id) AS seen_rows, count(*) FILTER (is_dropped) AS dropped_rows,
       count(DISTINCT (vendor_id, window_end)) FILTER (is_dropped) AS affected_windows
FROM (
    SELECT *, newest_pickup_ts >= window_end + to_minutes(delay_minutes) AS is_dropped
    FROM settings
    LEFT JOIN $seen_messages USING (report_name)
)
GROUP BY ALL
