SELECT file_name, line_no, line, legacy_reason AS reason
FROM feed_lines
WHERE legacy_reason IS NOT NULL
