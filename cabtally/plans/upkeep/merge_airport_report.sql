SELECT vendor_id, hour_start AS window_start, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts,
       sum(passenger_count)::BIGINT AS passenger_total,
       CASE WHEN bool_and(from_feed) THEN 'inserted' WHEN bool_or(from_feed) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM $archive_and_feed
WHERE is_airport
GROUP BY vendor_id, hour_start
