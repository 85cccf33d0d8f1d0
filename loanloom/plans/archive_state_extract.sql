SELECT nullif(COLUMNS(*), '') AS "\0"
FROM (
    SELECT address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt, policy_code, term
    FROM loan_archive
    WHERE upper(address_state) = 'IL'
)
