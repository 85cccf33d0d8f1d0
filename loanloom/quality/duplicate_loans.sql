SELECT
    loan_id,
    count(*) AS record_count,
    count(DISTINCT line) AS version_count,
    count(DISTINCT file_name) AS file_count,
    min(file_name) AS first_file,
    coalesce(sum(funded) FILTER (listing > 1), 0)::DECIMAL(28, 2) AS excess_funded
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY file_name, line_no) AS listing FROM csv_feed)
WHERE loan_id != ''
GROUP BY loan_id
HAVING count(*) > 1
