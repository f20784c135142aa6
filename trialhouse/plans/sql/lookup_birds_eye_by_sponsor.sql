SELECT *
FROM birds_eye
WHERE sponsor = 'QDV'
ORDER BY nct_number NULLS FIRST, sponsor NULLS FIRST, title NULLS FIRST, summary NULLS FIRST,
         start_year NULLS FIRST, start_month NULLS FIRST, phase NULLS FIRST,
         enrollment NULLS FIRST, status NULLS FIRST, condition NULLS FIRST
LIMIT 5
