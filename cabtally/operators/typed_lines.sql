-- Every line with each of its 18 fields typed on its own, and whether all of them are well formed.
SELECT line_id, file_name, bool_and(is_parsed) AS is_valid,
       max(integer_value) FILTER (field_position = 0) AS vendor_id,
       max(timestamp_value) FILTER (field_position = 1) AS pickup_ts,
       max(timestamp_value) FILTER (field_position = 2) AS dropoff_ts,
       max(integer_value) FILTER (field_position = 3) AS passenger_count,
       max(float_value) FILTER (field_position = 4) AS trip_distance,
       max(integer_value) FILTER (field_position = 5) AS rate_code_id,
       max(field_text) FILTER (field_position = 6) AS store_and_fwd_flag,
       max(integer_value) FILTER (field_position = 7) AS pickup_location_id,
       max(integer_value) FILTER (field_position = 8) AS dropoff_location_id,
       max(integer_value) FILTER (field_position = 9) AS payment_type,
       max(float_value) FILTER (field_position = 10) AS fare_amount,
       max(float_value) FILTER (field_position = 11) AS extra,
       max(float_value) FILTER (field_position = 12) AS mta_tax,
       max(float_value) FILTER (field_position = 13) AS tip_amount,
       max(float_value) FILTER (field_position = 14) AS tolls_amount,
       max(float_value) FILTER (field_position = 15) AS improvement_surcharge,
       max(float_value) FILTER (field_position = 16) AS total_amount,
       max(float_value) FILTER (field_position = 17) AS congestion_surcharge
FROM $line_fields
GROUP BY line_id, file_name
