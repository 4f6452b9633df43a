SELECT DISTINCT report_name, message_id, vendor_id, pickup_ts, window_end, newest_pickup_ts
FROM $seen_messages
WHERE newest_pickup_ts >= window_end
