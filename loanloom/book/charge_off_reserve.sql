WITH RECURSIVE standings AS MATERIALIZED (
    SELECT DISTINCT ON (month_end, loan_id) month_end, loan_id, loan_status, open_principal, address_state
    FROM loan_versions
    JOIN (SELECT unnest(['2023-12-31', '2024-01-31', '2024-02-29', '2024-03-31'])::DATE AS month_end)
        ON as_of_date <= month_end
    ORDER BY as_of_date DESC, dropped DESC, arrived_at DESC, file_name DESC, line_no DESC
),
statuses(status, running) AS (
    VALUES ('Current', true), ('Grace Period', true), ('Late', true), ('Fully Paid', false), ('Charged Off', false)
),
moves AS MATERIALIZED (
    SELECT a.loan_status AS source, b.loan_status AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.loan_status) AS share
    FROM standings a
    JOIN standings b ON a.loan_id = b.loan_id AND b.month_end = last_day(a.month_end + 1)
    WHERE a.loan_status IN (SELECT status FROM statuses WHERE running) AND b.loan_status IN (SELECT status FROM statuses)
    GROUP BY a.loan_status, b.loan_status
),
steps AS MATERIALIZED (
    FROM moves UNION ALL SELECT status, status, 1 FROM statuses WHERE status NOT IN (SELECT source FROM moves)
),
chances(ahead, status, chance) AS (
    SELECT 0, status, (status = 'Charged Off')::DOUBLE FROM statuses
    UNION ALL
    SELECT ahead + 1, source, sum(share * chance)
    FROM chances JOIN steps ON target = status
    WHERE ahead < 12
    GROUP BY ahead, source
)
SELECT
    upper(address_state) AS address_state,
    loan_status,
    count(*) AS loan_count,
    sum(open_principal)::DECIMAL(28, 2) AS open_total,
    chance AS charge_off_chance,
    sum(open_principal)::DOUBLE * chance AS reserve
FROM standings
JOIN (FROM chances JOIN statuses USING (status) WHERE running AND ahead = 12) ON status = loan_status
WHERE month_end = '2024-03-31' AND open_principal > 0
GROUP BY upper(address_state), loan_status, chance
