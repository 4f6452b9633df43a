WITH editions AS (
    SELECT * FROM (
        SELECT false AS is_new, * FROM $archived_trips
        UNION ALL BY NAME
        SELECT true AS is_new, * FROM $apply_trip_amendments
    )
    WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
), reports AS (
    SELECT is_new, 'airport' AS report_name, vendor_id, time_bucket(INTERVAL 1 HOUR, pickup_ts) AS window_start,
           sum(passenger_count)::BIGINT AS total, min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
    FROM editions
    WHERE rate_code_id = 2 AND passenger_count >= 2
    GROUP BY ALL
    UNION ALL
    SELECT is_new, 'long_trip', vendor_id, time_bucket(INTERVAL 3 HOUR, pickup_ts),
           count(*), min(pickup_ts), max(dropoff_ts)
    FROM editions
    WHERE dropoff_ts >= pickup_ts + INTERVAL 20 MINUTE
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT report_name, vendor_id, window_start,
       CASE WHEN o.total IS NULL THEN 'added' WHEN n.total IS NULL THEN 'removed' ELSE 'changed' END AS restatement,
       o.total AS old_total, n.total AS new_total, n.first_pickup_ts, n.last_dropoff_ts
FROM (SELECT * FROM reports WHERE NOT is_new) o
FULL JOIN (SELECT * FROM reports WHERE is_new) n USING (report_name, vendor_id, window_start)
WHERE o.total IS DISTINCT FROM n.total
   OR o.first_pickup_ts != n.first_pickup_ts OR o.last_dropoff_ts != n.last_dropoff_ts
