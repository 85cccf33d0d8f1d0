WITH measures AS (
    UNPIVOT (
        SELECT row_number() OVER () AS loan, income AS annual_income, funded AS funded_amt, rate AS int_rate,
            asked AS loan_amt, term_months AS term
        FROM archived
    ) ON COLUMNS(* EXCLUDE loan) INTO NAME field VALUE measure
),
pairs AS (
    SELECT a.field AS field_a, b.field AS field_b, a.measure AS x, b.measure AS y
    FROM measures AS a
    JOIN measures AS b ON a.loan = b.loan AND a.field < b.field
),
ranked AS (
    SELECT *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY field_a, field_b ORDER BY x), by_y AS (PARTITION BY field_a, field_b ORDER BY y)
),
fields AS (SELECT unnest(['annual_income', 'funded_amt', 'int_rate', 'loan_amt', 'term']) AS field)
SELECT
    a.field AS field_a,
    b.field AS field_b,
    count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM fields AS a
JOIN fields AS b ON a.field < b.field
LEFT JOIN ranked ON (ranked.field_a, ranked.field_b) = (a.field, b.field)
GROUP BY a.field, b.field
