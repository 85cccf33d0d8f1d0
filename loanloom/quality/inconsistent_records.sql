SELECT file_name, line_no, loan_id, contradiction
FROM (
    UNPIVOT (
        SELECT file_name, line_no, loan_id,
            funded > as_number(loan_amt) AS funded_above_request,
            open_principal::DECIMAL(28, 2) + principal_paid - funded > 0.01 AS principal_above_funding,
            principal_paid > as_number(fields[39]) AS principal_above_payments,
            loan_status = 'Fully Paid' AND open_principal > 0 AS repaid_but_open,
            last_payment_month < issue_month AS paid_before_issue,
            last_payment_month > as_of_date AS paid_after_report,
            issue_month > as_of_date AS issued_after_report
        FROM csv_feed
    ) ON COLUMNS(* EXCLUDE (file_name, line_no, loan_id)) INTO NAME contradiction VALUE applies
)
WHERE applies
