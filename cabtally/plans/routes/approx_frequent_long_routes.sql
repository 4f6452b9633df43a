SELECT vendor_id, pickup_location_id, dropoff_location_id, count(*) AS trip_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_long_trips
FROM $routed_trips
WHERE vendor_id IS NOT NULL AND duration_seconds >= 1200
GROUP BY vendor_id, pickup_location_id, dropoff_location_id
QUALIFY trip_estimate * 5000 >= total_long_trips
