WITH rounded AS (
    SELECT *, list_transform(
               [trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                total_amount, congestion_surcharge],
               lambda x: if(abs(x) < 1e9, printf('%.2f', round(x::DOUBLE * 100) / 100 + 0.0), NULL)) AS floats
    FROM $utc_trips
), texts AS (
    SELECT trip_id, store_and_fwd_flag,
           [vendor_id::VARCHAR, strftime(pickup_ts, '%Y-%m-%d %H:%M:%S.%g'),
            strftime(dropoff_ts, '%Y-%m-%d %H:%M:%S.%g'), passenger_count::VARCHAR, floats[1], rate_code_id::VARCHAR,
            store_and_fwd_flag, pickup_location_id::VARCHAR, dropoff_location_id::VARCHAR, payment_type::VARCHAR]
           || floats[2:] AS fields
    FROM rounded
)
SELECT trip_id, array_to_string(fields, ',') AS line_text
FROM texts
WHERE list_count(fields) = 18 AND NOT regexp_matches(store_and_fwd_flag, '[,\r\n]')
