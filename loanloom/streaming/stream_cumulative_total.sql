SELECT DISTINCT
    time_bucket(INTERVAL 10 SECONDS, arrived_at) AS batch_start,
    (sum(funded) FILTER (upper(address_state) = 'IL') OVER (ORDER BY batch_start NULLS FIRST))::DECIMAL(28, 2) AS total
FROM (FROM archived UNION ALL BY NAME FROM legacy_drops)
QUALIFY batch_start IS NOT NULL
