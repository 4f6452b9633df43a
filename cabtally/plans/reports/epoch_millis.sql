SELECT trip_id,
       epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, pickup_ts)) AS pickup_millis,
       epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, dropoff_ts)) AS dropoff_millis,
       time_bucket(INTERVAL 1 MILLISECOND, pickup_ts) AS shown_pickup_ts
FROM $timed_trips
