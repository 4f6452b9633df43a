WITH received AS (
    SELECT * EXCLUDE (message_id, received_ts) FROM $utc_messages
    UNION
    SELECT * EXCLUDE (line_id, file_name) FROM $valid_lines
), consolidated AS (
    SELECT * EXCLUDE (trip_id, amendment_id) FROM $apply_trip_amendments
    UNION
    (SELECT * FROM received EXCEPT SELECT * EXCLUDE (trip_id) FROM $archived_trips)
), timed AS (
    SELECT * FROM consolidated WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
)
SELECT 'airport' AS report_name, vendor_id, time_bucket(INTERVAL 1 HOUR, pickup_ts) AS window_start,
       sum(passenger_count)::BIGINT AS report_total, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
FROM timed
WHERE rate_code_id = 2 AND passenger_count >= 2
GROUP BY ALL
UNION ALL
SELECT 'long_trip', vendor_id, time_bucket(INTERVAL 3 HOUR, pickup_ts), count(*), min(pickup_ts), max(dropoff_ts)
FROM timed
WHERE epoch_us(dropoff_ts) - epoch_us(pickup_ts) >= 1200000000
GROUP BY ALL
HAVING count(*) >= 5
