WITH loans AS (
    SELECT grade, as_term(term) AS term_months, loan_status,
        date_diff('month', issue_month, CASE
            WHEN loan_status IN ('Charged Off', 'Fully Paid') THEN coalesce(last_payment_month, issue_month)
            ELSE as_of_date
        END) AS age,
        count(*) OVER (PARTITION BY grade, term_months ORDER BY age DESC) AS at_risk
    FROM csv_feed
    WHERE regexp_full_match(grade, '[A-G]') AND term_months IS NOT NULL AND loan_status != '' AND age >= 0
),
ages AS (
    SELECT grade, term_months, age::INTEGER AS age, at_risk,
        count(*) FILTER (loan_status = 'Charged Off') AS charged_off_count,
        count(*) FILTER (loan_status = 'Fully Paid') AS repaid_count
    FROM loans
    GROUP BY ALL
),
survival AS (
    SELECT *, coalesce(product(1 - (charged_off_count + repaid_count) / at_risk) OVER earlier, 1) AS running
    FROM ages
    WINDOW earlier AS (PARTITION BY grade, term_months ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE running,
    sum(running * charged_off_count / at_risk) OVER so_far AS charged_off_share,
    sum(running * repaid_count / at_risk) OVER so_far AS repaid_share
FROM survival
WINDOW so_far AS (PARTITION BY grade, term_months ORDER BY age)
