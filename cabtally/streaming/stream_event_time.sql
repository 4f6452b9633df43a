SELECT message_id, vendor_id, pickup_ts AS event_ts, hour_start AS airport_window, block_start AS long_trip_window
FROM $timed_messages
