WITH offered AS (SELECT * EXCLUDE (received_ts) FROM $stream_dedupe_trips),
     together AS (SELECT * FROM offered UNION ALL SELECT NULL, * EXCLUDE (trip_id) FROM $archived_trips),
     copies AS (SELECT * EXCLUDE (message_id), max(message_id) AS id, count(*) AS n FROM together GROUP BY ALL)
SELECT * FROM offered WHERE message_id IN (SELECT id FROM copies WHERE n = 1)
