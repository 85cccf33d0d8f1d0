SELECT
    decile,
    if(upper(home_ownership) IN ('MORTGAGE', 'RENT', 'OWN'), upper(home_ownership), 'OTHER') AS home_ownership,
    count(*) AS record_count,
    min(income) AS min_income,
    max(income) AS max_income,
    sum(funded)::DECIMAL(28, 2) AS funded_total,
    avg(funded / income) AS mean_loan_to_income
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY income) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM archived
    WHERE income > 0 AND funded > 0
)
GROUP BY ALL
