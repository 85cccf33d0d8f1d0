-- The lines of the exports and drops under both readings, and the archive with its numbers.
WITH all_lines AS NOT MATERIALIZED (
    SELECT false AS dropped, file_name, line_no, export_quarter, NULL::TIMESTAMP AS arrived_at, line FROM loan_feed
    UNION ALL
    SELECT true, file_name, line_no, NULL, make_timestamp(epoch_us(arrived_at)), line FROM loan_drops
),
split_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN line = '' THEN 'empty'
             WHEN contains(line, 'member_id') THEN 'header'
             WHEN contains(line, 'Total amount funded in policy code') THEN 'footer' END AS noise,
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)', 1) AS cells,
        regexp_replace(replace(line, ', ', '|'), '[a-z],', '', 'g') AS repaired,
        string_split(regexp_replace(repaired, '(,")+$', ''), ',"') AS pieces,
        coalesce(noise, CASE WHEN len(pieces) < 52 THEN 'short' END) AS legacy_reason
    FROM all_lines
),
feed_lines AS NOT MATERIALIZED (FROM split_lines WHERE NOT dropped),
drop_lines AS NOT MATERIALIZED (FROM split_lines WHERE dropped),
legacy_records AS NOT MATERIALIZED (
    SELECT dropped, file_name, line_no, arrived_at,
        cleaned(pieces[3]) AS loan_amt,
        cleaned(pieces[4]) AS funded_amt,
        cleaned(pieces[6]) AS term,
        cleaned(pieces[7]) AS int_rate,
        cleaned(pieces[9]) AS grade,
        cleaned(pieces[13]) AS home_ownership,
        cleaned(pieces[14]) AS annual_income,
        cleaned(pieces[24]) AS address_state,
        cleaned(pieces[52]) AS policy_code,
        as_number(funded_amt) AS funded
    FROM split_lines
    WHERE legacy_reason IS NULL
),
legacy_feed AS NOT MATERIALIZED (FROM legacy_records WHERE NOT dropped),
legacy_drops AS NOT MATERIALIZED (FROM legacy_records WHERE dropped),
csv_records AS NOT MATERIALIZED (
    SELECT *,
        fields[1] AS loan_id,
        fields[2] AS member_id,
        fields[3] AS loan_amt,
        fields[4] AS funded_amt,
        fields[6] AS term,
        fields[7] AS int_rate,
        as_number(fields[8]) AS installment,
        fields[9] AS grade,
        fields[11] AS emp_title,
        fields[13] AS home_ownership,
        fields[14] AS annual_income,
        as_month(fields[16]) AS issue_month,
        fields[17] AS loan_status,
        fields[24] AS address_state,
        as_number(fields[37]) AS open_principal,
        as_number(fields[41]) AS principal_paid,
        as_month(fields[46]) AS last_payment_month,
        as_date(fields[49]) AS as_of_date,
        fields[52] AS policy_code,
        as_number(funded_amt) AS funded
    FROM (
        SELECT dropped, file_name, line_no, export_quarter, arrived_at, line,
            [cleaned(cell) FOR cell IN cells] AS fields
        FROM split_lines
        WHERE noise IS NULL AND cells[52] != ''
    )
),
csv_feed AS NOT MATERIALIZED (FROM csv_records WHERE NOT dropped),
csv_drops AS NOT MATERIALIZED (FROM csv_records WHERE dropped),
loan_versions AS NOT MATERIALIZED (FROM csv_records WHERE loan_id != '' AND as_of_date IS NOT NULL),
feed_headers AS NOT MATERIALIZED (
    SELECT file_name, arg_min(names, line_no) AS names
    FROM (SELECT file_name, line_no, [cleaned(cell) FOR cell IN cells] AS names FROM feed_lines)
    WHERE list_contains(names, 'member_id')
    GROUP BY file_name
),
feed_cells AS NOT MATERIALIZED (
    SELECT [
        nullif(if(regexp_full_match(cell, '"([^"]|"")*"?'),
                  replace(regexp_extract(cell, '^"((?:[^"]|"")*)"?$', 1), '""', '"'),
                  cell), '')
        FOR cell IN cells
    ] AS c
    FROM feed_lines
    WHERE regexp_matches(line, '[^\x00-\x20]')
),
archived AS NOT MATERIALIZED (
    SELECT *,
        as_number(loan_amt) AS asked,
        as_number(funded_amt) AS funded,
        as_number(int_rate) AS rate,
        as_number(annual_income) AS income,
        as_term(term) AS term_months
    FROM loan_archive
)
