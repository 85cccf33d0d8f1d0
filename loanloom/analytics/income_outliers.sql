WITH incomes AS (
    SELECT
        state_code,
        income,
        quantile_disc(income, 0.25) OVER (PARTITION BY state_code) AS q1,
        quantile_disc(income, 0.75) OVER (PARTITION BY state_code) AS q3,
        3 * (q3::DECIMAL(28, 2) - q1) AS margin
    FROM archived
    JOIN state_codes ON upper(address_state) = state_code
    WHERE income IS NOT NULL
)
SELECT state_code, income AS annual_income, count(*) AS record_count, q1, q3
FROM incomes
WHERE income <= 0 OR income < q1 - margin OR income > q3 + margin
GROUP BY ALL
