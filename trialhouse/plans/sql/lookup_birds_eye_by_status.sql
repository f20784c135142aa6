SELECT *
FROM birds_eye
WHERE status = 'Completed'
ORDER BY start_year NULLS FIRST, nct_number NULLS FIRST, sponsor NULLS FIRST, title NULLS FIRST,
         summary NULLS FIRST, start_month NULLS FIRST, phase NULLS FIRST,
         enrollment NULLS FIRST, status NULLS FIRST, condition NULLS FIRST
LIMIT 5
