SELECT 'jfkTrips.csv' AS report_file, report_line FROM $format_tuple_text
UNION ALL
SELECT 'largeTrips.csv',
       regexp_replace(
           format('({},{},{},{},{})', vendor_id, trip_day, trip_count,
                  strftime(first_pickup_ts, '%Y-%m-%d %H:%M:%S.%g'), strftime(last_dropoff_ts, '%Y-%m-%d %H:%M:%S.%g')),
           '(\.\d+?)0*([,)])', '\1\2', 'g')
FROM $long_trip_report
