SELECT line
FROM loan_drops
