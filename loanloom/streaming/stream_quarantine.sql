WITH outcomes AS (
    SELECT
        arrived_at::DATE AS arrival_date,
        coalesce(legacy_reason, if(cleaned(pieces[52]) IN ('1', '2'), 'valid', 'invalid_policy')) AS outcome,
        count(*) AS line_count
    FROM drop_lines
    GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY arrival_date) AS day_share
FROM outcomes
