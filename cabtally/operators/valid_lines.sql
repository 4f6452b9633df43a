-- The trips of the valid lines.
SELECT * EXCLUDE (is_valid) FROM $typed_lines WHERE is_valid
