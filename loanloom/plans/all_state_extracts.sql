SELECT
    coalesce(state_code, 'OTHER') AS extract_name,
    count(*) AS record_count,
    sum(funded)::DECIMAL(28, 2) AS funded_total,
    count(*) - count(funded) AS unparsed_count
FROM csv_feed
LEFT JOIN state_codes ON upper(address_state) = state_code
GROUP BY extract_name
