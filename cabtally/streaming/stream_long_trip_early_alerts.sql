SELECT vendor_id, block_start AS window_start, message_id AS alert_message_id, received_ts AS alert_received_ts,
       min(pickup_ts) OVER so_far AS first_pickup_ts, max(dropoff_ts) OVER so_far AS last_dropoff_ts
FROM $timed_messages
WHERE is_long
WINDOW so_far AS (PARTITION BY vendor_id, block_start ORDER BY received_ts, message_id ROWS UNBOUNDED PRECEDING)
QUALIFY row_number() OVER so_far = 5
