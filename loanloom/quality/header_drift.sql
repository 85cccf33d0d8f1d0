WITH found AS (
    SELECT file_name, field_name, min(place) - 1 AS found_pos
    FROM (SELECT file_name, unnest(names) AS field_name, generate_subscripts(names, 1) AS place FROM feed_headers)
    WHERE field_name != ''
    GROUP BY ALL
),
expected AS (
    SELECT file_name, field_name, field_pos AS expected_pos
    FROM (SELECT file_name, unnest((SELECT list(field_pos) FROM feed_fields)) AS field_pos FROM feed_headers)
    JOIN feed_fields USING (field_pos)
)
SELECT
    file_name,
    field_name,
    CASE WHEN found_pos IS NULL THEN 'missing' WHEN expected_pos IS NULL THEN 'extra' ELSE 'moved' END AS drift,
    expected_pos,
    found_pos
FROM expected
FULL JOIN found USING (file_name, field_name)
WHERE expected_pos IS DISTINCT FROM found_pos
UNION ALL
SELECT DISTINCT file_name, '', 'no_header', NULL, NULL
FROM loan_feed
ANTI JOIN feed_headers USING (file_name)
