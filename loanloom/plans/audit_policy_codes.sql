SELECT file_name, line_no,
    loan_amt, funded_amt, term, int_rate, grade, home_ownership, annual_income, address_state, policy_code
FROM legacy_feed
WHERE policy_code NOT IN ('1', '2')
