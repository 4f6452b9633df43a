SELECT vendor_id, min(pickup_ts)::DATE AS trip_day, count(*) AS trip_count,
       min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
FROM $on_time_messages
WHERE report_name = 'long_trip' AND is_long
GROUP BY vendor_id, window_end
HAVING count(*) >= 5
