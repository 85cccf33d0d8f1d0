SELECT loan_amt, funded_amt, term, int_rate, grade, home_ownership, annual_income, address_state, policy_code
FROM legacy_feed
WHERE address_state = 'IL'
