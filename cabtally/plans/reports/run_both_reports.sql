SELECT * FROM $airport_file_lines
UNION ALL
SELECT 'largeTrips.csv',
       regexp_replace(
           format('({},{},{},{},{})', vendor_id, min(pickup_ts)::DATE, count(*),
                  strftime(min(pickup_ts), '%Y-%m-%d %H:%M:%S.%g'), strftime(max(dropoff_ts), '%Y-%m-%d %H:%M:%S.%g')),
           '(\.\d+?)0*([,)])', '\1\2', 'g')
FROM $valid_lines
WHERE dropoff_ts >= pickup_ts + INTERVAL 20 MINUTE
GROUP BY vendor_id, time_bucket(INTERVAL 3 HOUR, pickup_ts)
HAVING count(*) >= 5
