SELECT file_name, line_no, repaired AS line
FROM feed_lines
WHERE noise IS NULL
