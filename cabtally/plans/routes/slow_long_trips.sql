SELECT routed.*, trip_count AS route_trips, p50_seconds AS route_median_seconds
FROM $routed_trips routed
JOIN $route_duration_percentiles USING (pickup_location_id, dropoff_location_id)
WHERE duration_seconds >= 1200 AND duration_seconds > 3 * p50_seconds
