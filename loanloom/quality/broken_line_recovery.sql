WITH marked AS (
    SELECT *, starts_with(line, '"') AS starts, len(regexp_extract_all(line, '"')) % 2 = 1 AS odd FROM loan_feed
),
spans AS (
    SELECT file_name, line_no, lead(line_no) OVER file AS closer
    FROM marked
    WHERE starts OR odd
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY starts AND odd AND NOT lead(starts) OVER file
),
joined AS (
    SELECT spans.file_name, spans.line_no, count(*) AS line_count,
        string_agg(line, ' ' ORDER BY parts.line_no) AS whole,
        regexp_extract_all(',' || whole, ',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)', 1) AS cells
    FROM spans
    JOIN loan_feed AS parts ON parts.file_name = spans.file_name AND parts.line_no BETWEEN spans.line_no AND closer
    GROUP BY spans.file_name, spans.line_no
)
SELECT file_name, line_no, line_count,
    cleaned(cells[1]) AS loan_id,
    cleaned(cells[4]) AS funded_amt,
    cleaned(cells[24]) AS address_state,
    cleaned(cells[52]) AS policy_code,
    cleaned(cells[20]) AS description
FROM joined
WHERE cells[52] != '' AND NOT regexp_matches(whole, 'member_id|Total amount funded in policy code')
