SELECT vendor_id, block_start AS window_start, min(pickup_ts)::DATE AS trip_day, count(*) AS trip_count,
       min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts,
       CASE WHEN count(*) FILTER (NOT from_feed) < 5 THEN 'inserted'
            WHEN bool_or(from_feed) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM $archive_and_feed
WHERE is_long
GROUP BY vendor_id, block_start
HAVING count(*) >= 5
