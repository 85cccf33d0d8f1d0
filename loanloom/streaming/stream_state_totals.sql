SELECT
    upper(address_state) AS address_state,
    count(*) AS record_count,
    sum(funded)::DECIMAL(28, 2) AS funded_total,
    count(*) - count(funded) AS unparsed_count,
    max(arrived_at) AS last_arrived_at
FROM csv_drops
GROUP BY ALL
