SELECT
    state_code,
    sum(if(letter = 'A', amount, 0))::DECIMAL(28, 2) AS grade_a,
    sum(if(letter = 'B', amount, 0))::DECIMAL(28, 2) AS grade_b,
    sum(if(letter = 'C', amount, 0))::DECIMAL(28, 2) AS grade_c,
    sum(if(letter = 'D', amount, 0))::DECIMAL(28, 2) AS grade_d,
    sum(if(letter = 'E', amount, 0))::DECIMAL(28, 2) AS grade_e,
    sum(if(letter = 'F', amount, 0))::DECIMAL(28, 2) AS grade_f,
    sum(if(letter = 'G', amount, 0))::DECIMAL(28, 2) AS grade_g,
    sum(if(regexp_full_match(letter, '[A-G]'), 0, amount))::DECIMAL(28, 2) AS grade_other,
    sum(amount)::DECIMAL(28, 2) AS funded_total
FROM (SELECT *, upper(grade) AS letter, coalesce(funded, 0) AS amount FROM archived)
JOIN state_codes ON upper(address_state) = state_code
GROUP BY state_code
