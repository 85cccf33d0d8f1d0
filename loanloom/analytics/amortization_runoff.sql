-- Amounts are in cents, and rates in hundredths of a percent.
WITH RECURSIVE schedule AS (
    SELECT 0 AS month_no, as_term(term) AS last_month,
        (as_number(int_rate) * 100)::HUGEINT AS rate,
        (installment::DECIMAL(28, 2) * 100)::HUGEINT AS payment,
        0::HUGEINT AS interest,
        0::HUGEINT AS principal,
        (open_principal::DECIMAL(28, 2) * 100)::HUGEINT AS balance
    FROM csv_feed
    WHERE loan_status = 'Current' AND last_month > 0 AND open_principal > 0 AND installment > 0
        AND as_number(int_rate) BETWEEN 0 AND 100
    UNION ALL
    SELECT month_no + 1, last_month, rate, payment,
        (balance * rate + 60000) // 120000 AS due,
        if(month_no + 1 = last_month, balance, least(greatest(payment - due, 0), balance)) AS repaid,
        balance - repaid
    FROM schedule
    WHERE balance > 0
)
SELECT
    month_no,
    count(*) AS loan_count,
    (sum(interest)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS interest_total,
    (sum(principal)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS principal_total,
    (sum(balance)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS closing_balance
FROM schedule
WHERE month_no > 0
GROUP BY month_no
