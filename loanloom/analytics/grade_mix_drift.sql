WITH binned AS (
    SELECT export_quarter, if(regexp_full_match(upper(grade), '[A-G]'), upper(grade), '?') AS bin FROM csv_feed
),
bins AS (
    SELECT export_quarter, count(*) AS n, unnest(string_split('ABCDEFG?', '')) AS bin
    FROM binned
    GROUP BY export_quarter
),
shares AS (
    SELECT export_quarter, n,
        (coalesce(records, 0) + 0.5) / (n + 4) AS s,
        lag((coalesce(records, 0) + 0.5) / (n + 4)) OVER by_quarter AS t,
        lag(export_quarter) OVER by_quarter AS previous_quarter
    FROM bins
    LEFT JOIN (SELECT export_quarter, bin, count(*) AS records FROM binned GROUP BY ALL) USING (export_quarter, bin)
    WINDOW by_quarter AS (PARTITION BY bin ORDER BY export_quarter)
)
SELECT export_quarter, n AS record_count, previous_quarter, sum((s - t) * ln(s / t)) AS psi
FROM shares
GROUP BY ALL
