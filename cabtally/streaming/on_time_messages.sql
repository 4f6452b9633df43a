-- The messages that reach each report while their window is open.
SELECT * FROM $seen_messages WHERE newest_pickup_ts IS NULL OR newest_pickup_ts < window_end
