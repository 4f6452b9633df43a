SELECT * FROM $agg_long_trip_count WHERE trip_count >= 5
