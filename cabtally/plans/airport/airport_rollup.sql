SELECT *, passenger_total / max(passenger_total) OVER (PARTITION BY period_kind, period_start) AS passenger_share
FROM (
    SELECT period_kind, date_trunc(period_kind, pickup_ts)::DATE AS period_start, vendor_id, count(*) AS trip_count,
           sum(passenger_count)::BIGINT AS passenger_total, count(DISTINCT hour_start) AS active_hours
    FROM (SELECT *, unnest(['day', 'month']) AS period_kind FROM $timed_trips WHERE is_airport)
    GROUP BY period_kind, period_start, ROLLUP (vendor_id)
)
