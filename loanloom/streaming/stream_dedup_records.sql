SELECT DISTINCT ON (loan_id, as_of_date)
    loan_id, as_of_date, file_name, line_no, arrived_at, loan_status, funded AS funded_amt
FROM loan_versions
WHERE dropped
ORDER BY arrived_at, file_name, line_no
