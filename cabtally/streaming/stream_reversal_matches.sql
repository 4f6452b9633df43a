WITH payments AS (SELECT DISTINCT ON (message_id) * FROM $timed_messages WHERE isfinite(total_amount))
SELECT r.message_id AS reversal_message_id, c.message_id AS charge_message_id, r.vendor_id, r.pickup_ts, r.total_amount
FROM payments r
LEFT JOIN payments c ON c.vendor_id = r.vendor_id AND c.pickup_ts = r.pickup_ts AND c.dropoff_ts = r.dropoff_ts
                    AND c.total_amount = -r.total_amount
                    AND abs(epoch_us(c.received_ts) - epoch_us(r.received_ts)) <= 86400000000
WHERE r.total_amount < 0
