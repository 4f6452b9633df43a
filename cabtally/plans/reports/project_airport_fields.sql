SELECT trip_id, vendor_id, pickup_ts, dropoff_ts, passenger_count, rate_code_id FROM $timed_trips
