-- The archive's own rows have no delivery, and so come first in the running sums.
WITH files AS (
    SELECT
        file_name,
        min(arrived_at) AS modified,
        CASE WHEN modified < '2024-02-01' THEN 2 WHEN modified < '2024-03-01' THEN 1 ELSE 3 END AS delivery
    FROM drop_lines
    GROUP BY file_name
)
SELECT
    file_name,
    delivery,
    count(*) AS record_count,
    sum(in_state)::DECIMAL(28, 2) AS state_total,
    (sum(count(*)) OVER so_far)::BIGINT AS cumulative_count,
    (sum(sum(in_state)) OVER so_far)::DECIMAL(28, 2) AS cumulative_total
FROM (
    SELECT file_name, delivery, modified, if(upper(address_state) = 'IL', funded, NULL) AS in_state
    FROM (FROM archived UNION ALL BY NAME FROM legacy_drops JOIN files USING (file_name))
)
GROUP BY file_name, delivery, modified
WINDOW so_far AS (ORDER BY delivery NULLS FIRST, modified, file_name)
QUALIFY delivery IS NOT NULL
