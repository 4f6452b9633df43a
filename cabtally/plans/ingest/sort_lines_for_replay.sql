SELECT row_number() OVER (ORDER BY pickup_ts, dropoff_ts, line_id) AS replay_no, line_id,
       pickup_ts::DATE AS pickup_day, line_text
FROM $valid_lines
JOIN trip_lines USING (line_id)
