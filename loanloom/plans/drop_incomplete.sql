SELECT *
FROM loan_archive
WHERE funded_amt IS NOT NULL
