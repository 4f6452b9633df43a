SELECT pickup_location_id, dropoff_location_id, n AS trip_count, sorted[(n * 50 + 99) // 100] AS p50_seconds,
       sorted[(n * 90 + 99) // 100] AS p90_seconds, sorted[(n * 99 + 99) // 100] AS p99_seconds,
       long_trips / n AS long_share
FROM (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS n, list_sort(list(duration_seconds)) AS sorted,
           count(*) FILTER (duration_seconds >= 1200) AS long_trips
    FROM $routed_trips
    GROUP BY ALL
)
