WITH legacy_values AS (
    UNPIVOT legacy_feed
    ON loan_amt, funded_amt, term, int_rate, grade, home_ownership, annual_income, address_state, policy_code
    INTO NAME field_name VALUE legacy_value
),
csv_values AS (
    UNPIVOT csv_feed
    ON loan_amt, funded_amt, term, int_rate, grade, home_ownership, annual_income, address_state, policy_code
    INTO NAME field_name VALUE csv_value
)
SELECT file_name, line_no, field_name, legacy_value, csv_value
FROM legacy_values
FULL JOIN csv_values USING (file_name, line_no, field_name)
WHERE legacy_value IS DISTINCT FROM csv_value
