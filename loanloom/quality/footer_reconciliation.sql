WITH wanted AS (SELECT file_name, unnest(['1', '2']) AS policy_code FROM loan_feed GROUP BY file_name),
footers AS (
    SELECT file_name, policy_code, arg_max(substr(line, strpos(line, ':') + 1), line_no) AS stated
    FROM loan_feed
    JOIN wanted USING (file_name)
    WHERE starts_with(line, 'Total amount funded in policy code ' || policy_code || ':')
    GROUP BY ALL
),
parsed AS (SELECT file_name, policy_code, count(*) AS records, sum(funded) AS funded FROM csv_feed GROUP BY ALL)
SELECT
    file_name,
    policy_code,
    as_number(stated)::DECIMAL(28, 2) AS stated_total,
    coalesce(records, 0) AS parsed_count,
    coalesce(funded, 0)::DECIMAL(28, 2) AS parsed_total,
    (parsed_total - stated_total)::DECIMAL(28, 2) AS difference,
    CASE WHEN stated_total IS NULL THEN 'no_footer' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS verdict
FROM wanted
LEFT JOIN footers USING (file_name, policy_code)
LEFT JOIN parsed USING (file_name, policy_code)
