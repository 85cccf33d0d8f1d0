WITH loans AS (
    SELECT unnest(['before', 'after']) AS stage, address_state, policy_code, funded FROM archived
    UNION ALL
    SELECT unnest(['appended', 'after']), address_state, policy_code, funded FROM legacy_feed
)
SELECT
    stages.stage,
    count(loans.stage) AS record_count,
    (sum(funded) FILTER (upper(address_state) = 'IL'))::DECIMAL(28, 2) AS state_total,
    (sum(funded) FILTER (policy_code = '1'))::DECIMAL(28, 2) AS policy_total
FROM (VALUES ('before'), ('appended'), ('after')) AS stages(stage)
LEFT JOIN loans ON loans.stage = stages.stage
GROUP BY stages.stage
