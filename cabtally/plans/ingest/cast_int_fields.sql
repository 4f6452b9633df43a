SELECT line_id, vendor_id, passenger_count, rate_code_id, pickup_location_id, dropoff_location_id, payment_type
FROM $typed_lines
