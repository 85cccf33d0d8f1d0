SELECT address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt, policy_code, term
FROM legacy_feed
WHERE upper(address_state) = 'IL'
