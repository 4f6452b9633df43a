WITH counted AS (
    SELECT * EXCLUDE (trip_id), pickup_ts::DATE BETWEEN '2024-10-28' AND '2024-11-03' AS is_redone
    FROM $timed_trips
    WHERE is_airport
)
SELECT hour_start::DATE AS trip_day, vendor_id, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts,
       sum(passenger_count)::BIGINT AS passenger_total
FROM (SELECT DISTINCT * FROM counted WHERE is_redone UNION ALL SELECT * FROM counted WHERE NOT is_redone)
GROUP BY vendor_id, hour_start
