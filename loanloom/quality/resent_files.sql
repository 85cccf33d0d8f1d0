WITH files AS (
    SELECT file_name, min(arrived_at) AS arrived_at, list(line ORDER BY line) FILTER (noise IS NULL) AS content
    FROM drop_lines
    GROUP BY file_name
)
SELECT
    file_name,
    first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file,
    len(content) AS line_count,
    arrived_at
FROM files
WHERE len(content) > 0
QUALIFY file_name != original_file
