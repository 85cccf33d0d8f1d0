WITH issued AS (
    SELECT state_code, issue_month, funded
    FROM csv_feed
    JOIN state_codes ON upper(address_state) = state_code
    WHERE issue_month IS NOT NULL AND funded IS NOT NULL
),
calendar AS (
    SELECT
        state_code,
        unnest((
            SELECT generate_series(min(issue_month), max(issue_month), INTERVAL 1 MONTH) FROM issued
        ))::DATE AS issue_month
    FROM (SELECT DISTINCT state_code FROM issued)
),
months AS (
    SELECT state_code, issue_month, count(funded) AS record_count,
        coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total
    FROM calendar
    LEFT JOIN issued USING (state_code, issue_month)
    GROUP BY ALL
)
SELECT *,
    (sum(funded_total) OVER by_month)::DECIMAL(28, 2) AS running_total,
    funded_total / nullif(lag(funded_total, 12) OVER by_month, 0) AS yearly_ratio
FROM months
WINDOW by_month AS (PARTITION BY state_code ORDER BY issue_month)
