WITH profiled AS (
    SELECT
        state_code, territory, market, grade, funded, rate,
        if(income >= 0, floor(income)::BIGINT // 10000 * 10000, NULL) AS band,
        upper(home_ownership) AS home
    FROM archived
    LEFT JOIN state_codes ON upper(address_state) = state_code
),
by_state AS (
    SELECT *, state_code IS NOT NULL AND count(*) OVER (PARTITION BY state_code, band, home) >= 10 AS fits
    FROM profiled
),
by_territory AS (
    SELECT * REPLACE (territory IS NOT NULL AND count(*) OVER (PARTITION BY territory, band, home) >= 10 AS fits)
    FROM (FROM by_state WHERE NOT fits)
),
by_market AS (
    SELECT * REPLACE (market IS NOT NULL AND count(*) OVER (PARTITION BY market, band, home) >= 10 AS fits)
    FROM (FROM by_territory WHERE NOT fits)
),
by_book AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY band, home) >= 10 AS fits) FROM (FROM by_market WHERE NOT fits)
)
SELECT area_level, area, band AS income_band, home AS home_ownership, grade, funded AS funded_amt, rate AS int_rate
FROM (
    SELECT 'state' AS area_level, state_code AS area, * FROM by_state
    UNION ALL SELECT 'territory', territory, * FROM by_territory
    UNION ALL SELECT 'market', market, * FROM by_market
    UNION ALL SELECT 'all', 'All', * FROM by_book
)
WHERE fits
