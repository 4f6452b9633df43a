SELECT vendor_id, window_start, window_end, trip_count FROM $vendor_window_activity WHERE window_hours = 1
