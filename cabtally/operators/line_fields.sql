-- One row per line and field position, with the field's text, its value by type, and whether it is well formed.
WITH texts AS (
    SELECT line_id, file_name, unnest(range(18))::INTEGER AS field_position,
           unnest(string_split(line_text, ',')[1:18]) AS field_text
    FROM trip_lines
)
SELECT *,
       CASE WHEN kind = 'integer' AND regexp_full_match(field_text, '[+-]?\d+')
            THEN try_cast(field_text AS INTEGER) END AS integer_value,
       CASE WHEN kind = 'timestamp'
             AND regexp_full_match(field_text, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,9})?')
            THEN try_cast(regexp_replace(field_text, '(\.\d{3})\d+', '\1') AS TIMESTAMP) END AS timestamp_value,
       CASE WHEN kind = 'float'
             AND regexp_full_match(field_text,
                 '[\s\v]*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)[\s\v]*')
            THEN try_cast(regexp_replace(field_text, '([\d.])[fFdD]', '\1') AS FLOAT) END AS float_value,
       field_text IS NOT NULL
           AND (kind = 'string' OR integer_value IS NOT NULL OR timestamp_value IS NOT NULL OR float_value IS NOT NULL)
           AS is_parsed
FROM texts
JOIN $field_layout USING (field_position)
