WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
flagged AS (
    SELECT *, nct_number IN (SELECT nct_number FROM birds_eye) AS is_pharma FROM studies
),
named AS (
    SELECT lower(trim(condition, ' ')) AS condition, is_pharma
    FROM flagged
    WHERE trim(condition, ' ') <> ''
)
SELECT condition, count(*) AS studies, count(*) FILTER (is_pharma) AS pharma_studies,
       avg(is_pharma::INT) AS pharma_share,
       pharma_share / nullif((SELECT avg(is_pharma::INT) FROM named), 0) AS crowding
FROM named
GROUP BY condition
