-- The feed with its times as UTC wall-clock values.
SELECT * REPLACE (
           make_timestamp(epoch_us(received_ts)) AS received_ts,
           make_timestamp(epoch_us(pickup_ts)) AS pickup_ts,
           make_timestamp(epoch_us(dropoff_ts)) AS dropoff_ts)
FROM trip_feed
