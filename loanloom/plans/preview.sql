SELECT address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt, policy_code, term
FROM loan_archive
ORDER BY ALL NULLS FIRST
LIMIT 20
