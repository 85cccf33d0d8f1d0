SELECT
    state_code,
    (row_number() OVER (PARTITION BY state_code ORDER BY funded DESC, file_name, line_no))::INTEGER AS place,
    file_name,
    line_no,
    loan_id,
    grade,
    funded AS funded_amt
FROM csv_feed
JOIN state_codes ON upper(address_state) = state_code
WHERE funded IS NOT NULL
QUALIFY place <= 10
