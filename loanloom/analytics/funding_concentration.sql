WITH ranked AS (
    SELECT
        state_code,
        funded,
        row_number() OVER largest_first AS place,
        sum(funded) OVER largest_first AS running,
        count(*) OVER (PARTITION BY state_code) AS n,
        sum(funded) OVER (PARTITION BY state_code) AS total
    FROM archived
    JOIN state_codes ON upper(address_state) = state_code
    WHERE funded > 0
    WINDOW largest_first AS (PARTITION BY state_code ORDER BY funded DESC ROWS UNBOUNDED PRECEDING)
)
SELECT
    state_code,
    n AS record_count,
    total::DECIMAL(28, 2) AS funded_total,
    sum(funded::DECIMAL(28, 2) * (n + 1 - 2 * place)) / (n * total) AS gini,
    sum(funded) FILTER (place <= ceil(n / 10)) / total AS top_tenth_share,
    min(place) FILTER (2 * running >= total) AS loans_for_half
FROM ranked
GROUP BY state_code, n, total
