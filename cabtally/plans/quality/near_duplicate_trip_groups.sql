WITH RECURSIVE near AS MATERIALIZED (
    SELECT a.trip_id AS one, b.trip_id AS other
    FROM $timed_trips a
    JOIN $timed_trips b USING (vendor_id, pickup_location_id, dropoff_location_id)
    WHERE a.trip_id != b.trip_id
      AND abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 30000000
      AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 30000000
), reach AS (
    SELECT one AS trip_id, other AS reached FROM near
    UNION
    SELECT trip_id, other FROM reach JOIN near ON one = reached
)
SELECT trip_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY trip_id
