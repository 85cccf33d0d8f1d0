SELECT
    file_name,
    count(*) AS record_count,
    count(*) FILTER (upper(address_state) = 'IL') AS state_count,
    (sum(funded) FILTER (upper(address_state) = 'IL'))::DECIMAL(28, 2) AS state_total,
    count(*) FILTER (upper(address_state) = 'IL' AND funded IS NULL) AS unparsed_count
FROM legacy_drops
WHERE arrived_at >= TIMESTAMP '2024-02-01'
GROUP BY file_name
