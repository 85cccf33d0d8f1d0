SELECT
    time_bucket(INTERVAL 10 SECONDS, arrived_at) AS batch_start,
    (sum(funded) FILTER (upper(address_state) = 'IL'))::DECIMAL(28, 2) AS total
FROM legacy_drops
GROUP BY batch_start
