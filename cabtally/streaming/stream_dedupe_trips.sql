SELECT *
FROM $utc_messages
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
                 pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
                 tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
    ORDER BY received_ts, message_id) = 1
