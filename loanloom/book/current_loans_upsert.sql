SELECT DISTINCT ON (loan_id)
    loan_id, as_of_date, loan_status, address_state, funded AS funded_amt, open_principal, file_name
FROM loan_versions
ORDER BY as_of_date DESC, dropped DESC, arrived_at DESC, file_name DESC, line_no DESC
