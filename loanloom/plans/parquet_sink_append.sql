SELECT address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt, policy_code, term
FROM (FROM loan_archive UNION ALL BY NAME FROM legacy_feed)
