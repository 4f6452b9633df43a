SELECT line_id, f[1] AS vendor_id, f[2] AS pickup_ts, f[3] AS dropoff_ts, f[4] AS passenger_count,
       f[5] AS trip_distance, f[6] AS rate_code_id, f[7] AS store_and_fwd_flag, f[8] AS pickup_location_id,
       f[9] AS dropoff_location_id, f[10] AS payment_type, f[11] AS fare_amount, f[12] AS extra, f[13] AS mta_tax,
       f[14] AS tip_amount, f[15] AS tolls_amount, f[16] AS improvement_surcharge, f[17] AS total_amount,
       f[18] AS congestion_surcharge
FROM (SELECT line_id, string_split(line_text, ',') AS f FROM trip_lines)
