SELECT vendor_id, first_pickup_ts::DATE AS trip_day, trip_count, first_pickup_ts, last_dropoff_ts
FROM $having_min_trips
