SELECT vendor_id, pickup_ts::DATE AS trip_day, payment_type, count(*) AS trip_count,
       sum(cents[1])::BIGINT AS fare_cents, sum(cents[2])::BIGINT AS tip_cents, sum(cents[3])::BIGINT AS total_cents,
       sum(if(rate_code_id = 2, cents[3], 0))::BIGINT AS airport_rate_cents
FROM (
    SELECT *, list_transform([fare_amount, tip_amount, total_amount],
                             lambda x: round(if(abs(x) < 1e9, x::DOUBLE, 0) * 100)::BIGINT) AS cents
    FROM $utc_trips
    WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL
)
GROUP BY ALL
