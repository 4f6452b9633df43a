WITH airport_trips AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, pickup_ts) AS window_start
    FROM $valid_lines
    WHERE rate_code_id = 2 AND passenger_count >= 2
    QUALIFY window_start = max(window_start) OVER (PARTITION BY file_name ORDER BY line_id)
), all_trips AS (
    SELECT *, time_bucket(INTERVAL 3 HOUR, pickup_ts) AS window_start
    FROM $valid_lines
    QUALIFY window_start = max(window_start) OVER (PARTITION BY file_name ORDER BY line_id)
), counts AS (
    SELECT file_name, vendor_id,
           list_reduce(
               list({'p': pickup_ts, 'd': dropoff_ts,
                     'n': ((epoch_ms(dropoff_ts) - epoch_ms(pickup_ts)) // 60000 % 60 >= 20)::BIGINT} ORDER BY line_id),
               lambda so_far, trip: CASE
                   WHEN (epoch_ms(so_far.d) - epoch_ms(so_far.p)) // 60000 % 60 < 20 THEN trip
                   WHEN trip.n = 0 THEN so_far
                   ELSE {'p': least(so_far.p, trip.p), 'd': greatest(so_far.d, trip.d), 'n': so_far.n + 1} END
           ) AS state
    FROM all_trips
    GROUP BY file_name, vendor_id, window_start
), padded AS (
    SELECT file_name, 'jfkTrips.csv' AS report_file,
           format('({},{},{},{})', vendor_id, strftime(min(pickup_ts), '%Y-%m-%d %H:%M:%S.%g'),
                  strftime(max(dropoff_ts), '%Y-%m-%d %H:%M:%S.%g'), sum(passenger_count)::BIGINT) AS line
    FROM airport_trips
    GROUP BY file_name, vendor_id, window_start
    UNION ALL
    SELECT file_name, 'largeTrips.csv',
           format('({},{},{},{},{})', vendor_id, state.p::DATE, state.n,
                  strftime(state.p, '%Y-%m-%d %H:%M:%S.%g'), strftime(state.d, '%Y-%m-%d %H:%M:%S.%g'))
    FROM counts
    WHERE state.n >= 5
)
SELECT file_name, report_file, regexp_replace(line, '(\.\d+?)0*([,)])', '\1\2', 'g') AS report_line FROM padded
