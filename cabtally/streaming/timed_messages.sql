-- Messages that have a vendor and both times, with their windows and what each report makes of them.
SELECT *, time_bucket(INTERVAL 1 HOUR, pickup_ts) AS hour_start, time_bucket(INTERVAL 3 HOUR, pickup_ts) AS block_start,
       epoch_us(dropoff_ts) - epoch_us(pickup_ts) AS micros,
       coalesce(rate_code_id = 2 AND passenger_count >= 2, false) AS is_airport, micros >= 1200000000 AS is_long
FROM $utc_messages
WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
