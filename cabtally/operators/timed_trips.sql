-- Archived trips that have a vendor and both times, with their one-hour and three-hour windows.
SELECT *, time_bucket(INTERVAL 1 HOUR, pickup_ts) AS hour_start, time_bucket(INTERVAL 3 HOUR, pickup_ts) AS block_start
FROM $utc_trips
WHERE vendor_id IS NOT NULL AND micros IS NOT NULL
