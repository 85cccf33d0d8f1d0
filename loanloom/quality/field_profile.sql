WITH cells AS (SELECT unnest(range(52)) AS field_pos, unnest(fields[:52]) AS cell FROM csv_feed),
commonest AS (
    SELECT DISTINCT ON (field_pos) field_pos, cell AS top_value, count(*) AS records
    FROM cells
    WHERE cell != ''
    GROUP BY field_pos, cell
    ORDER BY records DESC, top_value
)
SELECT
    field_pos,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT nullif(cell, '')) AS distinct_count,
    count(as_number(cell)) AS number_count,
    min(as_number(cell)) AS min_number,
    max(as_number(cell)) AS max_number,
    max(length(cell)) AS max_length,
    any_value(top_value) AS top_value,
    coalesce(any_value(records), 0) AS top_count
FROM cells
LEFT JOIN commonest USING (field_pos)
GROUP BY field_pos
