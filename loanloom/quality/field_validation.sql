WITH cells AS (
    SELECT file_name, line_no, fields, unnest((SELECT list(field_pos) FROM feed_fields)) AS field_pos FROM csv_feed
),
named AS (SELECT *, coalesce(fields[field_pos + 1], '') AS field_value FROM cells JOIN feed_fields USING (field_pos))
SELECT *
FROM (
    SELECT file_name, line_no, field_name, field_value,
        CASE WHEN field_value = '' THEN if(is_required, 'missing', NULL)
             WHEN field_kind = 'number' AND as_number(field_value) IS NULL THEN 'malformed'
             WHEN field_kind = 'term' AND as_term(field_value) IS NULL THEN 'malformed'
             WHEN field_kind = 'month' AND as_month(field_value) IS NULL THEN 'malformed'
             WHEN field_kind = 'date' AND as_date(field_value) IS NULL THEN 'malformed'
             WHEN field_name = 'address_state' AND field_value NOT IN (SELECT state_code FROM state_codes)
                 THEN 'unknown_state' END AS problem
    FROM named
)
WHERE problem IS NOT NULL
