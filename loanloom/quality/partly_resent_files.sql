WITH traced AS (
    SELECT
        file_name,
        funded,
        count(*) OVER (PARTITION BY file_name) AS line_count,
        first(file_name) OVER (PARTITION BY line ORDER BY arrived_at, file_name) AS source
    FROM drop_lines
    LEFT JOIN (SELECT file_name, line_no, funded FROM csv_drops) USING (file_name, line_no)
    WHERE noise IS NULL
)
SELECT
    file_name,
    line_count,
    count(*) AS repeated_count,
    coalesce(sum(funded), 0)::DECIMAL(28, 2) AS repeated_funded,
    first(source ORDER BY shared DESC, source) AS main_source,
    count(*) / line_count AS repeated_share
FROM (SELECT *, count(*) OVER (PARTITION BY file_name, source) AS shared FROM traced WHERE source != file_name)
GROUP BY file_name, line_count
