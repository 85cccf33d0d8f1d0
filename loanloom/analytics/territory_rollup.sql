SELECT market, territory, state_code, count(is_loan) AS record_count,
    coalesce(sum(funded), 0)::DECIMAL(28, 2) AS funded_total
FROM (
    SELECT
        coalesce(market, 'Unassigned') AS market,
        coalesce(territory, 'Unassigned') AS territory,
        coalesce(state_code, 'Unassigned') AS state_code,
        is_loan,
        funded
    FROM (SELECT *, true AS is_loan FROM archived)
    FULL JOIN state_codes ON upper(address_state) = state_code
)
GROUP BY ROLLUP (market, territory, state_code)
