SELECT trip_id, vendor_id, list_sum(cents[2:])::BIGINT AS charges_cents, cents[1] AS total_cents,
       total_cents - charges_cents AS gap_cents
FROM (
    SELECT *, list_transform(
               [total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                congestion_surcharge],
               lambda x: round(if(abs(x) < 1e9, x::DOUBLE, NULL) * 100)::BIGINT) AS cents
    FROM trips
)
WHERE list_count(cents) = 8 AND gap_cents != 0
