SELECT file_name, line_no,
    kept[3] AS loan_amt, kept[4] AS funded_amt, kept[6] AS term, kept[7] AS int_rate, kept[9] AS grade,
    kept[13] AS home_ownership, kept[14] AS annual_income, kept[24] AS address_state, kept[52] AS policy_code
FROM (SELECT *, if(legacy_reason IS NULL, pieces, NULL) AS kept FROM feed_lines WHERE noise IS NULL)
