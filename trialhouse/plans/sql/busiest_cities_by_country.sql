WITH cities AS (
    SELECT facility_country, lower(trim(facility_city, ' ')) AS city,
           count(DISTINCT nct_number) AS studies,
           count(DISTINCT nct_number) FILTER (
               nct_number IN (SELECT nct_number FROM birds_eye)
           ) AS pharma_studies
    FROM locations
    WHERE nct_number IS NOT NULL AND facility_country IS NOT NULL AND city <> ''
    GROUP BY facility_country, city
)
SELECT facility_country, city,
       row_number() OVER (PARTITION BY facility_country ORDER BY studies DESC, city) AS position,
       studies, pharma_studies
FROM cities
QUALIFY position <= 10
