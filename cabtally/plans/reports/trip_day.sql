SELECT vendor_id, window_start, first_pickup_ts::DATE AS trip_day, last_dropoff_ts::DATE AS last_dropoff_day
FROM $having_min_trips
