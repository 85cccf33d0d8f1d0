SELECT loan_amt AS loanAmt, funded_amt AS fundedAmt, term, int_rate AS intRate, grade, home_ownership AS homeOwnership,
    annual_income AS annualIncome, address_state AS addressState, policy_code AS policyCode
FROM legacy_feed
