SELECT *
FROM loan_archive
WHERE address_state = 'IL'
