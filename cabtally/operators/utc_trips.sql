-- Archived trips with their times as UTC wall-clock values, their duration and what each report makes of them.
SELECT * REPLACE (
           make_timestamp(epoch_us(pickup_ts)) AS pickup_ts,
           make_timestamp(epoch_us(dropoff_ts)) AS dropoff_ts),
       epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS micros,
       coalesce(rate_code_id = 2 AND passenger_count >= 2, false) AS is_airport,
       coalesce(micros >= 1200000000, false) AS is_long
FROM trips
