WITH totals AS (
    SELECT report_name, vendor_id, if(report_name = 'airport', hour_start, block_start) AS window_start,
           if(report_name = 'airport', 1, 5) AS bar,
           (sum(contribution) FILTER (newest_pickup_ts IS NULL OR newest_pickup_ts < window_end))::BIGINT AS live,
           sum(contribution)::BIGINT AS corrected_total,
           min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts
    FROM (SELECT *, if(report_name = 'airport', passenger_count, 1) AS contribution FROM $seen_messages)
    WHERE report_name = 'airport' OR is_long
    GROUP BY ALL
)
SELECT report_name, vendor_id, window_start, if(live >= bar, live, NULL) AS published_total, corrected_total,
       first_pickup_ts, last_dropoff_ts
FROM totals
WHERE corrected_total >= bar AND live IS DISTINCT FROM corrected_total
