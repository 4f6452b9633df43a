-- The lines of the airport report file over the valid lines.
SELECT 'jfkTrips.csv' AS report_file,
       regexp_replace(
           format('({},{},{},{})', vendor_id, strftime(min(pickup_ts), '%Y-%m-%d %H:%M:%S.%g'),
                  strftime(max(dropoff_ts), '%Y-%m-%d %H:%M:%S.%g'), sum(passenger_count)::BIGINT),
           '(\.\d+?)0*([,)])', '\1\2', 'g') AS report_line
FROM $valid_lines
WHERE rate_code_id = 2 AND passenger_count >= 2
GROUP BY vendor_id, time_bucket(INTERVAL 1 HOUR, pickup_ts)
