SELECT if(is_valid, 'loaded', 'quarantined') AS outcome, if(is_valid, pickup_ts::DATE, NULL) AS pickup_day,
       count(*) AS line_count, (sum(passenger_count) FILTER (is_valid))::BIGINT AS passenger_total
FROM $typed_lines
GROUP BY ALL
