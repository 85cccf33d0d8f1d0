WITH accepted AS (
    FROM loan_versions
    WHERE dropped AND loan_status != ''
    QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY loan_id ORDER BY arrived_at, file_name, line_no)
)
SELECT file_name, line_no, loan_id, as_of_date,
    lag(loan_status) OVER (PARTITION BY loan_id ORDER BY arrived_at, file_name, line_no) AS old_status,
    loan_status AS new_status
FROM accepted
QUALIFY old_status != new_status
