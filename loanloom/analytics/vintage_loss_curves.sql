WITH loans AS (
    SELECT *, year(issue_month) || 'Q' || quarter(issue_month) AS vintage
    FROM csv_feed
    WHERE issue_month IS NOT NULL AND funded > 0
),
losses AS (
    SELECT
        vintage,
        greatest(date_diff('month', issue_month, last_payment_month), 0)::INTEGER AS age,
        count(*) AS charged_off_count,
        sum(greatest(funded::DECIMAL(28, 2) - coalesce(principal_paid, 0), 0))::DECIMAL(28, 2) AS loss
    FROM loans
    WHERE loan_status = 'Charged Off'
    GROUP BY ALL
)
SELECT losses.*,
    (sum(loss) OVER (PARTITION BY vintage ORDER BY age))::DECIMAL(28, 2) AS cumulative_loss,
    cumulative_loss / lent AS cumulative_loss_rate
FROM losses
JOIN (SELECT vintage, sum(funded) AS lent FROM loans GROUP BY vintage) USING (vintage)
