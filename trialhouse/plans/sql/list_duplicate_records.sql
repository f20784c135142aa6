SELECT * EXCLUDE (serialid), count(*) AS copies
FROM locations
WHERE nct_number IS NOT NULL
GROUP BY ALL
HAVING copies > 1
