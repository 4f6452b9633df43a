WITH records AS (
    SELECT * EXCLUDE (trip_id), count(*) AS copies FROM $timed_trips WHERE is_airport GROUP BY ALL
), rides AS (
    SELECT vendor_id, hour_start, passenger_count, sum(copies) AS records, count(*) AS different,
           greatest(sum(CASE WHEN total_amount < 0 THEN -1 ELSE 1 END), 0) AS standing
    FROM records
    GROUP BY vendor_id, hour_start, pickup_ts, dropoff_ts, passenger_count, abs(total_amount)
)
SELECT vendor_id, hour_start AS window_start, sum(records * passenger_count)::BIGINT AS passenger_total,
       sum((records - different) * passenger_count)::BIGINT AS resent_passengers,
       sum((different - standing) * passenger_count)::BIGINT AS reversed_passengers,
       sum(standing * passenger_count)::BIGINT AS net_passengers
FROM rides
GROUP BY ALL
