-- The columns of the archive alone, with times as UTC wall-clock values.
SELECT * EXCLUDE (micros, is_airport, is_long) FROM $utc_trips
