-- The archive's own rows have no batch, and so come first in the running sums.
SELECT
    batch_start,
    count(*) AS batch_count,
    sum(in_state)::DECIMAL(28, 2) AS batch_total,
    (sum(count(*)) OVER so_far)::BIGINT AS cumulative_count,
    (sum(sum(in_state)) OVER so_far)::DECIMAL(28, 2) AS cumulative_total
FROM (
    SELECT
        time_bucket(INTERVAL 10 SECONDS, arrived_at) AS batch_start,
        if(upper(address_state) = 'IL', funded, NULL) AS in_state
    FROM (FROM archived UNION ALL BY NAME FROM legacy_drops)
)
GROUP BY batch_start
WINDOW so_far AS (ORDER BY batch_start NULLS FIRST)
QUALIFY batch_start IS NOT NULL
