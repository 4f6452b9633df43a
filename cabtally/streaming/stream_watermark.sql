SELECT report_name, time_bucket(INTERVAL 1 HOUR, received_ts) AS received_hour,
       max(greatest(pickup_ts, newest_pickup_ts)) - INTERVAL 1 MILLISECOND AS watermark_ts
FROM $seen_messages
GROUP BY ALL
