SELECT window_hours, vendor_id, window_start, window_start + to_hours(window_hours) AS window_end,
       count(*) AS trip_count, sum(coalesce(passenger_count, 0))::BIGINT AS passenger_total,
       min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts,
       count(*) FILTER (is_airport) AS airport_trips, count(*) FILTER (is_long) AS long_trips
FROM (SELECT *, unnest([1, 3]) AS window_hours, unnest([hour_start, block_start]) AS window_start FROM $timed_trips)
GROUP BY ALL
