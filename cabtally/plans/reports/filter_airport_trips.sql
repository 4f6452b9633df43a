SELECT * FROM $project_airport_fields WHERE rate_code_id = 2 AND passenger_count >= 2
