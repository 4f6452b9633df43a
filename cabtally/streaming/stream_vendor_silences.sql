SELECT vendor_id, received_ts AS last_seen_ts,
       lead(received_ts) OVER (PARTITION BY vendor_id ORDER BY received_ts) AS resumed_ts
FROM (SELECT DISTINCT vendor_id, received_ts FROM $utc_messages WHERE vendor_id IS NOT NULL)
QUALIFY coalesce(resumed_ts, max(received_ts) OVER ()) > received_ts + INTERVAL 3 HOUR
