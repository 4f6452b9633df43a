SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT is_valid) AS invalid_count,
       min(line_id) FILTER (NOT is_valid) AS first_invalid_line_id,
       if(bool_and(is_valid), 'loaded', 'rejected') AS load_status,
       if(bool_and(is_valid), count(*), 0) AS loaded_trips,
       if(bool_and(is_valid), min(pickup_ts), NULL) AS first_pickup_ts,
       if(bool_and(is_valid), max(dropoff_ts), NULL) AS last_dropoff_ts
FROM $typed_lines
GROUP BY file_name
