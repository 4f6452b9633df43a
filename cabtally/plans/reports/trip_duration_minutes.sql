SELECT trip_id,
       epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, pickup_ts)) AS pickup_millis,
       epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, dropoff_ts)) AS dropoff_millis,
       pickup_ts::DATE AS trip_day,
       (dropoff_millis - pickup_millis) // 60000 AS duration_minutes,
       (duration_minutes % 60)::INTEGER AS literal_minutes,
       duration_minutes >= 20 AS is_long,
       literal_minutes >= 20 AS is_long_literal
FROM $utc_trips
