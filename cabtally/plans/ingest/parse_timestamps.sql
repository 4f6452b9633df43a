SELECT line_id, pickup_ts, dropoff_ts FROM $typed_lines
