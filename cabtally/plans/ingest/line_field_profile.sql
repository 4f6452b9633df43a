SELECT field_position, field_name,
       count(line_id) FILTER (field_text IS NULL) AS missing_count,
       count(*) FILTER (field_text = '') AS empty_count,
       count(*) FILTER (field_text != '' AND is_parsed) AS parsed_count,
       count(*) FILTER (field_text != '' AND NOT is_parsed) AS malformed_count,
       count(DISTINCT file_name) FILTER (field_text != '' AND NOT is_parsed) AS malformed_files
FROM $field_layout
LEFT JOIN $line_fields USING (field_position, field_name)
GROUP BY ALL
