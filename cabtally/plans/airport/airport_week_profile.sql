SELECT vendor_id, isodow(window_start)::INTEGER AS iso_weekday, hour(window_start)::INTEGER AS hour_of_day,
       count(*) AS active_hours, sum(load)::BIGINT AS passenger_total, median(load) AS median_load,
       max(load) AS peak_load, first(window_start ORDER BY load DESC, window_start) AS peak_hour_start
FROM (SELECT vendor_id, window_start, passenger_total AS load FROM $airport_totals)
GROUP BY ALL
