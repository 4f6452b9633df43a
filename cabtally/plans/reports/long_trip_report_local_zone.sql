-- DuckDB reads an ambiguous time as its later instant, so the hour before is taken where it shows the same time.
WITH later AS (
    SELECT *, timezone('America/New_York', pickup_ts) AS p, timezone('America/New_York', dropoff_ts) AS d
    FROM $valid_lines
), instants AS (
    SELECT vendor_id,
           if(timezone('America/New_York', p - INTERVAL 1 HOUR) = pickup_ts, p - INTERVAL 1 HOUR, p) AS pickup,
           if(timezone('America/New_York', d - INTERVAL 1 HOUR) = dropoff_ts, d - INTERVAL 1 HOUR, d) AS dropoff
    FROM later
)
SELECT vendor_id, timezone('America/New_York', min(pickup))::DATE AS trip_day, count(*) AS trip_count,
       timezone('UTC', min(pickup)) AS first_pickup_ts, timezone('UTC', max(dropoff)) AS last_dropoff_ts
FROM instants
WHERE epoch_ms(dropoff) - epoch_ms(pickup) >= 1200000
GROUP BY vendor_id, time_bucket(INTERVAL 3 HOUR, timezone('UTC', pickup))
HAVING count(*) >= 5
