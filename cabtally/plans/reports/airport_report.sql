SELECT vendor_id, first_pickup_ts, last_dropoff_ts, passenger_total FROM $airport_totals
