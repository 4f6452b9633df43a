WITH firsts AS (
    SELECT * EXCLUDE (trip_id), min(trip_id) AS first_id, count(*) AS copy_count FROM $archived_trips GROUP BY ALL
)
SELECT archived.*, copy_count
FROM $archived_trips archived
JOIN firsts ON trip_id = first_id
