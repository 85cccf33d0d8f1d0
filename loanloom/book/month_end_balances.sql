WITH standings AS (
    SELECT DISTINCT ON (month_end, loan_id) month_end, loan_status, open_principal
    FROM loan_versions
    JOIN (SELECT unnest(['2023-12-31', '2024-01-31', '2024-02-29', '2024-03-31'])::DATE AS month_end)
        ON as_of_date <= month_end
    ORDER BY as_of_date DESC, dropped DESC, arrived_at DESC, file_name DESC, line_no DESC
)
SELECT month_end, loan_status, count(*) AS loan_count, sum(open_principal)::DECIMAL(28, 2) AS open_total
FROM standings
GROUP BY ALL
