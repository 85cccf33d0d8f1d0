SELECT line
FROM loan_feed
