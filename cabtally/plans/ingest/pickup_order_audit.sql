SELECT file_name, count(*) AS trip_count, count(*) FILTER (pickup_ts < mark) AS behind_count,
       greatest(max(epoch_ms(mark) - epoch_ms(pickup_ts)), 0) AS max_lag_millis,
       count(*) FILTER (mark >= time_bucket(INTERVAL 1 HOUR, pickup_ts) + INTERVAL 1 HOUR) AS past_hour_count,
       count(*) FILTER (mark >= time_bucket(INTERVAL 3 HOUR, pickup_ts) + INTERVAL 3 HOUR) AS past_three_hour_count
FROM (
    SELECT file_name, pickup_ts,
           max(pickup_ts) OVER (PARTITION BY file_name ORDER BY line_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM $valid_lines
)
GROUP BY file_name
