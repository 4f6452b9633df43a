SELECT * EXCLUDE (window_start) FROM $stream_airport_upsert QUALIFY window_start < max(window_start) OVER ()
