WITH days AS (
    SELECT DISTINCT ON (loan_id, as_of_date) loan_id, as_of_date, loan_status
    FROM loan_versions
    WHERE loan_status != ''
    ORDER BY dropped DESC, arrived_at DESC, file_name DESC, line_no DESC
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY loan_id ORDER BY as_of_date)
            - row_number() OVER (PARTITION BY loan_id, loan_status ORDER BY as_of_date) AS run
    FROM days
)
SELECT
    loan_id,
    min(as_of_date) AS valid_from,
    lead(min(as_of_date)) OVER (PARTITION BY loan_id ORDER BY min(as_of_date)) AS valid_to,
    loan_status,
    count(*) AS report_count
FROM runs
GROUP BY loan_id, loan_status, run
