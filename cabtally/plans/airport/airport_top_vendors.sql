SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY passenger_total DESC, vendor_id))::INTEGER AS vendor_rank,
       vendor_id, passenger_total,
       passenger_total / sum(passenger_total) OVER (PARTITION BY window_start) AS passenger_share
FROM $airport_totals
QUALIFY vendor_rank <= 3
