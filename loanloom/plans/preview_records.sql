SELECT file_name, line_no,
    address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt, policy_code, term
FROM legacy_feed
ORDER BY file_name, line_no
LIMIT 20
