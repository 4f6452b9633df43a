SELECT regexp_replace(
           format('({},{},{},{})', vendor_id, strftime(first_pickup_ts, '%Y-%m-%d %H:%M:%S.%g'),
                  strftime(last_dropoff_ts, '%Y-%m-%d %H:%M:%S.%g'), passenger_total),
           '(\.\d+?)0*([,)])', '\1\2', 'g') AS report_line
FROM $airport_report
