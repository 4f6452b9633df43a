SELECT report_name, vendor_id, window_end, count(*) FILTER (is_dropped) AS dropped_rows,
       (sum(contribution) FILTER (is_dropped))::BIGINT AS lost_total, sum(contribution)::BIGINT AS full_total,
       lost_total > 0 AND (report_name = 'airport' OR full_total >= 5) AS falls_short
FROM (
    SELECT *, newest_pickup_ts >= window_end AS is_dropped,
           IF(report_name = 'airport', passenger_count, is_long::INT) AS contribution
    FROM $seen_messages
)
GROUP BY report_name, vendor_id, window_end
HAVING dropped_rows > 0
