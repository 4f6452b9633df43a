SELECT vendor_id, len(delays) AS message_count,
       delays[(len(delays) * 50 + 99) // 100] AS p50_minutes, delays[(len(delays) * 90 + 99) // 100] AS p90_minutes,
       delays[(len(delays) * 99 + 99) // 100] AS p99_minutes, delays[-1] AS max_minutes,
       len(list_filter(delays, lambda minutes: minutes < 0)) AS early_count
FROM (
    SELECT vendor_id, list_sort(list(floor((epoch_us(received_ts) - epoch_us(pickup_ts)) / 6e7)::BIGINT)) AS delays
    FROM $timed_messages
    GROUP BY vendor_id
)
