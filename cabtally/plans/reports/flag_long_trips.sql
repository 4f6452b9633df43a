SELECT trip_id, vendor_id, pickup_ts, dropoff_ts, is_long, (micros // 60000000 % 60 >= 20)::INTEGER AS literal_seed
FROM $timed_trips
