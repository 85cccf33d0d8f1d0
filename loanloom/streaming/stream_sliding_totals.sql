WITH windowed AS (
    SELECT territory, funded,
        time_bucket(INTERVAL 6 HOURS, arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM csv_drops
    LEFT JOIN state_codes ON upper(address_state) = state_code
)
SELECT
    window_start,
    coalesce(territory, 'Unassigned') AS territory,
    count(*) AS record_count,
    sum(funded)::DECIMAL(28, 2) AS funded_total,
    max(funded) AS largest_amount
FROM windowed
GROUP BY ALL
