SELECT vendor_id, window_start, passenger_total FROM $airport_totals
