WITH placed AS (
    SELECT *, if(names IS NULL, [3, 4, 6, 7, 9, 13, 14, 24, 52], [
        list_position(names, name)
        FOR name IN ['loan_amt', 'funded_amt', 'term', 'int_rate', 'grade', 'home_ownership', 'annual_income',
                     'address_state', 'policy_code']
    ]) AS places
    FROM feed_lines
    LEFT JOIN feed_headers USING (file_name)
)
SELECT file_name, line_no,
    cleaned(cells[places[1]]) AS loan_amt,
    cleaned(cells[places[2]]) AS funded_amt,
    cleaned(cells[places[3]]) AS term,
    cleaned(cells[places[4]]) AS int_rate,
    cleaned(cells[places[5]]) AS grade,
    cleaned(cells[places[6]]) AS home_ownership,
    cleaned(cells[places[7]]) AS annual_income,
    cleaned(cells[places[8]]) AS address_state,
    cleaned(cells[places[9]]) AS policy_code
FROM placed
WHERE noise IS NULL AND cells[list_max(places)] != ''
