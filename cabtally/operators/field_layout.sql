-- The position, name and kind of each of the 18 fields of a line.
SELECT field_position::INTEGER AS field_position,
       ['vendor_id', 'pickup_ts', 'dropoff_ts', 'passenger_count', 'trip_distance', 'rate_code_id',
        'store_and_fwd_flag', 'pickup_location_id', 'dropoff_location_id', 'payment_type', 'fare_amount', 'extra',
        'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge'][field_position + 1] AS field_name,
       CASE WHEN field_position IN (1, 2) THEN 'timestamp'
            WHEN field_position = 6 THEN 'string'
            WHEN field_position IN (0, 3, 5, 7, 8, 9) THEN 'integer'
            ELSE 'float' END AS kind
FROM range(18) AS positions(field_position)
