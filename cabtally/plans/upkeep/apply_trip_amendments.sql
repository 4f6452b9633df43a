WITH winners AS (
    SELECT * REPLACE (make_timestamp(epoch_us(pickup_ts)) AS pickup_ts,
                      make_timestamp(epoch_us(dropoff_ts)) AS dropoff_ts)
    FROM trip_amendments
    WHERE change_kind IN ('replace', 'void')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_ts DESC, amendment_id DESC) = 1
)
SELECT * FROM $archived_trips ANTI JOIN winners USING (trip_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_ts, change_kind) FROM winners WHERE change_kind = 'replace'
