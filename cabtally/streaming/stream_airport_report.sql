SELECT vendor_id, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts,
       sum(passenger_count)::BIGINT AS passenger_total
FROM $on_time_messages
WHERE report_name = 'airport'
GROUP BY vendor_id, window_end
