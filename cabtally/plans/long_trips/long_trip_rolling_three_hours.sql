SELECT DISTINCT vendor_id, pickup_ts AS first_pickup_ts, count(*) OVER period AS trip_count,
       max(dropoff_ts) OVER period AS last_dropoff_ts
FROM $timed_trips
WHERE is_long
WINDOW period AS (PARTITION BY vendor_id ORDER BY epoch_us(pickup_ts)
                  RANGE BETWEEN CURRENT ROW AND 10799999999 FOLLOWING)
QUALIFY trip_count >= 5
