-- In cents, and moved up by 150,000, the sampling points are the multiples of 250,000.
WITH summed AS (
    SELECT *, sum(funded) OVER (ORDER BY file_name, line_no) AS running FROM csv_feed WHERE funded > 0
)
SELECT file_name, line_no, loan_id, funded AS funded_amt, running::DECIMAL(28, 2) AS running_total,
    (((running + 150000) * 100)::HUGEINT // 25000000 - ((running - funded + 150000) * 100)::HUGEINT // 25000000)::BIGINT
        AS hits
FROM summed
WHERE hits > 0
