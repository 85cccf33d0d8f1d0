SELECT
    count(*) AS extract_count,
    sum(funded)::DECIMAL(28, 2) AS total,
    sum(funded)::VARCHAR AS total_text,
    count(*) - count(funded) AS unparsed_count,
    'loan_amt,funded_amt,term,int_rate,grade,home_ownership,annual_income,address_state,policy_code' AS column_names
FROM legacy_feed
WHERE address_state = 'IL'
