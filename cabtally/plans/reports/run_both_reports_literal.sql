SELECT * FROM $airport_file_lines
UNION ALL
SELECT 'largeTrips.csv',
       regexp_replace(
           format('({},{},{},{},{})', vendor_id, state.p::DATE, state.n,
                  strftime(state.p, '%Y-%m-%d %H:%M:%S.%g'), strftime(state.d, '%Y-%m-%d %H:%M:%S.%g')),
           '(\.\d+?)0*([,)])', '\1\2', 'g')
FROM (
    SELECT vendor_id,
           list_reduce(
               list({'p': pickup_ts, 'd': dropoff_ts,
                     'n': ((epoch_ms(dropoff_ts) - epoch_ms(pickup_ts)) // 60000 % 60 >= 20)::BIGINT}
                    ORDER BY pickup_ts, dropoff_ts),
               lambda so_far, trip: CASE
                   WHEN (epoch_ms(so_far.d) - epoch_ms(so_far.p)) // 60000 % 60 < 20 THEN trip
                   WHEN trip.n = 0 THEN so_far
                   ELSE {'p': least(so_far.p, trip.p), 'd': greatest(so_far.d, trip.d), 'n': so_far.n + 1} END
           ) AS state
    FROM $valid_lines
    GROUP BY vendor_id, time_bucket(INTERVAL 3 HOUR, pickup_ts)
)
WHERE state.n >= 5
