-- Trips with a route and a positive duration, in whole seconds.
SELECT trip_id, vendor_id, pickup_location_id, dropoff_location_id, micros // 1000000 AS duration_seconds
FROM $utc_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND micros > 0
