WITH seen AS (FROM $seen_messages),
losses AS (
    SELECT report_name, window_end AS closed_end, count(*) AS dropped
    FROM seen
    WHERE newest_pickup_ts >= window_end
    GROUP BY ALL
)
SELECT report_name, message_id, vendor_id, received_ts, pickup_ts,
       count(*) AS windows_cut_short, sum(dropped)::BIGINT AS dropped_rows
FROM seen
JOIN losses USING (report_name)
WHERE pickup_ts >= closed_end AND (newest_pickup_ts IS NULL OR newest_pickup_ts < closed_end)
GROUP BY ALL
