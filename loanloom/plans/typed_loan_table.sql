SELECT asked AS loan_amt, funded AS funded_amt, term_months, rate AS int_rate, grade, home_ownership,
    income AS annual_income, address_state, policy_code
FROM archived
WHERE archived.funded_amt IS NOT NULL
