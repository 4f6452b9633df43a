SELECT file_name, original_file, count(*) AS repeated_lines, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, valid_lines, count(*) / valid_lines AS repeated_share
FROM (
    SELECT *, first_value(file_name) OVER (PARTITION BY line_text ORDER BY line_id) AS original_file,
           count(*) OVER (PARTITION BY file_name) AS valid_lines
    FROM trip_lines
    WHERE line_id IN (SELECT line_id FROM $valid_lines)
)
WHERE file_name != original_file
GROUP BY file_name, original_file, valid_lines
