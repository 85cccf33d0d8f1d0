SELECT
    grade,
    term_months,
    count(*) AS record_count,
    min(rate) AS min_rate,
    quantile_cont(rate::DOUBLE, 0.1) AS p10,
    quantile_cont(rate::DOUBLE, 0.5) AS p50,
    quantile_cont(rate::DOUBLE, 0.9) AS p90,
    max(rate) AS max_rate
FROM archived
WHERE regexp_full_match(grade, '[A-G]') AND term_months IS NOT NULL AND rate IS NOT NULL
GROUP BY ALL
