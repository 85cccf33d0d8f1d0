SELECT
    policy_code,
    grade,
    term,
    count(*) AS record_count,
    sum(funded)::DECIMAL(28, 2) AS funded_total,
    count(*) FILTER (funded < asked) AS underfunded_count,
    coalesce(sum(asked - funded) FILTER (funded < asked), 0)::DECIMAL(28, 2) AS shortfall_total,
    sum(rate::DOUBLE * funded) / sum(funded) FILTER (rate IS NOT NULL) AS weighted_rate
FROM (
    SELECT coalesce(policy_code, '') AS policy_code, coalesce(grade, '') AS grade, coalesce(term, '') AS term,
        asked, funded, rate
    FROM archived
    WHERE asked > 0 AND funded > 0
)
GROUP BY CUBE (policy_code, grade, term)
HAVING count(*) > 0
