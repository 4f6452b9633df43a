SELECT vendor_id, window_start, first_pickup_ts, last_dropoff_ts FROM $airport_totals
