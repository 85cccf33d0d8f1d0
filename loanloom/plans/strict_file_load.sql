SELECT
    file_name,
    count(noise) AS noise_count,
    count(*) FILTER (legacy_reason = 'short') AS short_count,
    count(*) FILTER (legacy_reason IS NULL) AS record_count,
    min(line_no) FILTER (legacy_reason = 'short') AS first_short_line,
    record_count > 0 AS has_rows,
    if(short_count = 0, record_count, 0) AS loaded_count
FROM drop_lines
GROUP BY file_name
