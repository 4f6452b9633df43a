SELECT line_id, file_name, line_text, len(string_split(line_text, ','))::INTEGER AS field_count,
       if(field_count < 18, NULL, field_name) AS bad_field,
       CASE WHEN field_count < 18 THEN 'too_few_fields'
            WHEN field_text = '' THEN 'empty_field'
            ELSE 'bad_' || kind END AS reason
FROM $line_fields
JOIN trip_lines USING (line_id, file_name)
WHERE NOT is_parsed
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY field_position) = 1
