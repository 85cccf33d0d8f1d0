SELECT DISTINCT
    time_bucket(INTERVAL 10 SECONDS, arrived_at) AS batch_start,
    count(*) OVER (ORDER BY batch_start NULLS FIRST) AS record_count
FROM (FROM archived UNION ALL BY NAME FROM legacy_drops)
QUALIFY batch_start IS NOT NULL
