SELECT file_name, line_no,
    loan_amt, funded_amt, term, int_rate, grade, home_ownership, annual_income, address_state, policy_code
FROM feed_lines
LEFT JOIN legacy_feed USING (file_name, line_no)
WHERE noise IS NULL
