WITH starts AS (
    SELECT DISTINCT ON (loan_id) loan_id, as_of_date AS start_date, loan_status AS start_status
    FROM loan_versions
    WHERE loan_status != '' AND NOT dropped
    ORDER BY as_of_date DESC, file_name DESC, line_no DESC
),
ends AS (
    SELECT DISTINCT ON (loan_id) loan_id, loan_status AS end_status
    FROM loan_versions
    LEFT JOIN starts USING (loan_id)
    WHERE loan_status != '' AND dropped AND (start_date IS NULL OR as_of_date > start_date)
    ORDER BY as_of_date DESC, arrived_at DESC, file_name DESC, line_no DESC
),
moves AS (
    SELECT coalesce(start_status, 'New') AS from_status, coalesce(end_status, 'No News') AS to_status,
        count(*) AS loan_count
    FROM starts
    FULL JOIN ends USING (loan_id)
    GROUP BY ALL
)
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY from_status) AS roll_rate
FROM moves
