SELECT
    count(*) AS record_count,
    (SELECT count(*) FROM loan_feed) - count(*) AS rejected_count,
    count(*) FILTER (policy_code NOT IN ('1', '2')) AS invalid_policy_count,
    count(*) FILTER (address_state = 'IL') AS state_count,
    (sum(funded) FILTER (address_state = 'IL'))::DECIMAL(28, 2) AS state_total,
    count(*) FILTER (address_state = 'IL' AND funded IS NULL) AS state_unparsed,
    (sum(funded) FILTER (policy_code = '1'))::DECIMAL(28, 2) AS policy_total,
    count(*) FILTER (policy_code = '1' AND funded IS NULL) AS policy_unparsed
FROM legacy_feed
