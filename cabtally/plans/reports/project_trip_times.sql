SELECT trip_id, vendor_id, pickup_ts, dropoff_ts FROM $timed_trips
