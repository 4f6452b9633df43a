-- The messages that each report sees, with the newest pickup that it saw before them.
SELECT *, max(pickup_ts) OVER (PARTITION BY report_name ORDER BY received_ts, message_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_pickup_ts
FROM (
    SELECT 'airport' AS report_name, hour_start + INTERVAL 1 HOUR AS window_end, * FROM $timed_messages WHERE is_airport
    UNION ALL
    SELECT 'long_trip', block_start + INTERVAL 3 HOUR, * FROM $timed_messages
)
