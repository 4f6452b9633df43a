WITH messages AS (
    SELECT message_id, vendor_id, passenger_count, rate_code_id, make_timestamp(epoch_us(received_ts)) AS received,
           make_timestamp(epoch_us(pickup_ts)) AS pickup, make_timestamp(epoch_us(dropoff_ts)) AS dropoff
    FROM unchecked_feed
    WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
), routed AS (
    SELECT 'quarantine' AS output_name, time_bucket(INTERVAL 1 HOUR, pickup) AS window_start, 1 AS contribution, *
    FROM messages WHERE pickup > received
    UNION ALL
    SELECT 'airport', time_bucket(INTERVAL 1 HOUR, pickup), passenger_count, *
    FROM messages WHERE pickup <= received AND rate_code_id = 2 AND passenger_count >= 2
    UNION ALL
    SELECT 'long_trip', time_bucket(INTERVAL 3 HOUR, pickup), (dropoff >= pickup + INTERVAL 20 MINUTE)::INT, *
    FROM messages WHERE pickup <= received
), counted AS (
    SELECT * FROM routed
    QUALIFY output_name = 'quarantine'
         OR window_start = max(window_start) OVER (PARTITION BY output_name ORDER BY received, message_id)
)
SELECT output_name, vendor_id, window_start, sum(contribution)::BIGINT AS output_total,
       min(pickup) AS first_pickup_ts, max(dropoff) AS last_dropoff_ts
FROM counted
WHERE contribution > 0
GROUP BY output_name, vendor_id, window_start
HAVING output_name != 'long_trip' OR output_total >= 5
