SELECT vendor_id, window_start, passenger_total, baseline_hours, baseline_sum / baseline_hours AS baseline_mean
FROM (
    SELECT *, count(*) OVER baseline AS baseline_hours, sum(passenger_total) OVER baseline AS baseline_sum
    FROM $airport_totals
    WINDOW baseline AS (PARTITION BY vendor_id ORDER BY window_start
                        RANGE BETWEEN INTERVAL 672 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
WHERE passenger_total * baseline_hours > 3 * baseline_sum
