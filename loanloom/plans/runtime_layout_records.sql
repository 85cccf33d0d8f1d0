SELECT loan_id, fields[16] AS issue_month, loan_status, emp_title, funded_amt,
    nullif(fields[53], '') AS application_type
FROM csv_feed
