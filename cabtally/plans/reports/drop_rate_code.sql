SELECT * EXCLUDE (rate_code_id) FROM $filter_airport_trips
