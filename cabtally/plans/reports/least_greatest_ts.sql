SELECT trip_id, least(pickup_ts, dropoff_ts) AS earlier_ts, greatest(pickup_ts, dropoff_ts) AS later_ts,
       micros < 0 AS is_reversed
FROM $timed_trips
