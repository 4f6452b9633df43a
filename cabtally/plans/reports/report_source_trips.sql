SELECT 'airport' AS report_name, trip_id, vendor_id, hour_start AS window_start,
       passenger_count::BIGINT AS contribution,
       (sum(passenger_count) OVER (PARTITION BY vendor_id, hour_start))::BIGINT AS report_total
FROM $timed_trips
WHERE is_airport
UNION ALL
SELECT 'long_trip', trip_id, vendor_id, block_start, 1, count(*) OVER (PARTITION BY vendor_id, block_start) AS total
FROM $timed_trips
WHERE is_long
QUALIFY total >= 5
