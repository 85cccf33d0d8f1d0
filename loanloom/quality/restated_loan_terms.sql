WITH stated AS (
    SELECT
        loan_id,
        unnest(['funded_amt', 'int_rate', 'term', 'installment', 'issue_month']) AS field_name,
        unnest([funded::VARCHAR, rate::VARCHAR, months::VARCHAR, installment::VARCHAR, issue_month::VARCHAR]) AS shown,
        unnest([funded, rate, months, installment, (issue_month - DATE '1900-01-01')::INTEGER]) AS size
    FROM (SELECT *, as_number(int_rate) AS rate, as_term(term) AS months FROM csv_records WHERE loan_id != '')
)
SELECT
    loan_id,
    field_name,
    count(shown) AS record_count,
    arg_min(shown, size) AS lowest_value,
    arg_max(shown, size) AS highest_value
FROM stated
GROUP BY loan_id, field_name
HAVING count(DISTINCT shown) > 1
