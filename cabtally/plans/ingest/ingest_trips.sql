SELECT * EXCLUDE (line_id, file_name) FROM $valid_lines
