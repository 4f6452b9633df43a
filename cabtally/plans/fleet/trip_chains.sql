WITH RECURSIVE moving AS (
    SELECT * FROM $timed_trips WHERE micros > 0
), candidates AS (
    SELECT a.trip_id AS earlier_id, a.dropoff_ts, b.trip_id AS later_id
    FROM moving a
    JOIN moving b ON b.vendor_id = a.vendor_id AND b.pickup_location_id = a.dropoff_location_id
                 AND b.pickup_ts BETWEEN a.dropoff_ts AND a.dropoff_ts + INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (PARTITION BY a.trip_id ORDER BY b.pickup_ts, b.trip_id) = 1
), links AS MATERIALIZED (
    SELECT earlier_id, later_id
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY later_id ORDER BY dropoff_ts DESC, earlier_id) = 1
), walk AS (
    SELECT trip_id, vendor_id, trip_id AS chain_id, 1::BIGINT AS chain_position
    FROM moving
    WHERE trip_id NOT IN (SELECT later_id FROM links)
    UNION ALL
    SELECT later_id, vendor_id, chain_id, chain_position + 1 FROM walk JOIN links ON earlier_id = trip_id
)
SELECT *, count(*) OVER (PARTITION BY chain_id) AS chain_length FROM walk
