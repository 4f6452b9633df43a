SELECT vendor_id, window_start, state.n AS trip_count, state.p AS first_pickup_ts, state.d AS last_dropoff_ts
FROM (
    SELECT vendor_id, block_start AS window_start,
           list_reduce(
               list({'p': pickup_ts, 'd': dropoff_ts, 'n': (micros // 60000000 % 60 >= 20)::BIGINT}
                    ORDER BY pickup_ts, dropoff_ts),
               lambda so_far, trip: CASE
                   WHEN (epoch_us(so_far.d) - epoch_us(so_far.p)) // 60000000 % 60 < 20 THEN trip
                   WHEN trip.n = 0 THEN so_far
                   ELSE {'p': least(so_far.p, trip.p), 'd': greatest(so_far.d, trip.d), 'n': so_far.n + 1} END
           ) AS state
    FROM $timed_trips
    GROUP BY vendor_id, block_start
)
