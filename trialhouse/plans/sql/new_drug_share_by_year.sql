WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
flagged AS (
    SELECT *, nct_number IN (SELECT nct_number FROM birds_eye) AS is_pharma FROM studies
),
tested AS (
    SELECT nct_number, is_pharma, start_date::DATE AS day,
           lower(trim(intervention_name, ' ')) AS drug,
           day = min(day) OVER (PARTITION BY drug) AS is_debut
    FROM flagged JOIN interventions USING (nct_number)
    WHERE intervention_type = 'Drug' AND drug NOT IN ('', 'placebo') AND day IS NOT NULL
)
SELECT year(day) AS start_year, if(is_pharma, 'pharma', 'other') AS cohort,
       count(DISTINCT nct_number) AS studies,
       count(DISTINCT nct_number) FILTER (is_debut) AS novel_studies,
       novel_studies / count(DISTINCT nct_number) AS novel_share
FROM tested
GROUP BY start_year, cohort
