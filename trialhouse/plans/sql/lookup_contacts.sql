SELECT *
FROM contacts
WHERE last_name = 'Pellisk and Company'
ORDER BY nct_number NULLS FIRST, first_name NULLS FIRST, middle_name NULLS FIRST,
         last_name NULLS FIRST, degrees NULLS FIRST, phone NULLS FIRST, phone_ext NULLS FIRST,
         email NULLS FIRST, serialid NULLS FIRST
LIMIT 10
