WITH stages(step, stage) AS (
    VALUES (1, 'opened'), (2, 'streamed'), (3, 'backfilled'), (4, 'compacted'), (5, 'resumed')
),
written AS (
    SELECT 1 AS since, * FROM archived
    UNION ALL BY NAME
    SELECT if(arrived_at < '2024-02-01', 2, 5) AS since, * FROM legacy_drops
    UNION ALL BY NAME
    SELECT 3 AS since, * FROM legacy_feed
)
SELECT
    stage,
    count(since) AS record_count,
    count(DISTINCT [
        address_state, annual_income, funded_amt, grade, home_ownership, int_rate, loan_amt, policy_code, term
    ]) FILTER (since IS NOT NULL) AS distinct_count,
    sum(funded) FILTER (upper(address_state) = 'IL')::DECIMAL(28, 2) AS state_total,
    'address_state,annual_income,funded_amt,grade,home_ownership,int_rate,loan_amt,policy_code,term' AS column_names
FROM stages
LEFT JOIN written ON since <= step
GROUP BY stage
