WITH states AS (
    SELECT
        upper(stored) AS address_state,
        count(*) AS record_count,
        sum(funded)::DECIMAL(28, 2) AS funded_total,
        (sum(funded) FILTER (stored = upper(stored)))::DECIMAL(28, 2) AS exact_case_total,
        count(*) - count(funded) AS unparsed_count
    FROM (SELECT coalesce(address_state, '') AS stored, funded FROM archived)
    GROUP BY ALL
)
SELECT *,
    funded_total / nullif(sum(funded_total) OVER (), 0) AS funded_share,
    if(funded_total IS NULL, NULL, rank() OVER (ORDER BY funded_total DESC NULLS LAST)) AS state_rank
FROM states
