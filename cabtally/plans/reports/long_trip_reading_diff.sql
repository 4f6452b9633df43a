SELECT vendor_id, window_start, d.trip_count AS documented_count, l.trip_count AS literal_count,
       CASE WHEN l.trip_count < 5 THEN 'missed'
            WHEN l.trip_count = d.trip_count AND l.first_pickup_ts = d.first_pickup_ts
             AND l.last_dropoff_ts = d.last_dropoff_ts THEN 'same'
            ELSE 'differs' END AS verdict
FROM $having_min_trips d
JOIN $agg_long_trip_fold l USING (vendor_id, window_start)
