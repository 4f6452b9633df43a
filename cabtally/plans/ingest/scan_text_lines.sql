SELECT line_text FROM trip_lines
