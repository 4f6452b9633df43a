WITH gaps AS (
    SELECT *, pickup_ts - lag(pickup_ts) OVER (PARTITION BY vendor_id ORDER BY pickup_ts) AS quiet
    FROM $timed_messages
    WHERE is_airport
), numbered AS (
    SELECT *, count(*) FILTER (quiet > INTERVAL 15 MINUTE) OVER (PARTITION BY vendor_id ORDER BY pickup_ts) AS wave
    FROM gaps
)
SELECT vendor_id, min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts,
       max(dropoff_ts) AS last_dropoff_ts, count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_total
FROM numbered
GROUP BY vendor_id, wave
