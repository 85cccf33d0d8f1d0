SELECT *
FROM loan_archive
