WITH firsts AS (
    SELECT DISTINCT ON (loan_id) issue_month, state_code, funded, dropped
    FROM csv_records
    JOIN state_codes ON upper(address_state) = state_code
    WHERE loan_id != '' AND issue_month IS NOT NULL AND funded IS NOT NULL
    ORDER BY dropped, arrived_at, file_name, line_no
)
SELECT issue_month, state_code, count(*) AS loan_count, sum(funded)::DECIMAL(28, 2) AS funded_total,
    count(*) FILTER (dropped) AS added_count
FROM firsts
GROUP BY ALL
