WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
flagged AS (
    SELECT *, nct_number IN (SELECT nct_number FROM birds_eye) AS is_pharma FROM studies
),
drug_studies AS (
    SELECT *, lower(trim(condition, ' ')) AS disease
    FROM flagged
    WHERE start_date IS NOT NULL AND disease <> ''
      AND nct_number IN (SELECT nct_number FROM interventions WHERE intervention_type = 'Drug')
),
entries AS (
    SELECT year(start_date) AS start_year, if(is_pharma, 'pharma', 'other') AS cohort,
           (
               SELECT count(*) FROM drug_studies AS earlier
               WHERE earlier.nct_number <> study.nct_number AND earlier.disease = study.disease
                 AND earlier.phase IN ('Phase 3', 'Phase 4')
                 AND earlier.overall_status = 'Completed'
                 AND earlier.completion_date::DATE < study.start_date::DATE
           ) AS precedents
    FROM drug_studies AS study
)
SELECT start_year, cohort, count(*) AS studies, count(*) FILTER (precedents > 0) AS treated_studies,
       treated_studies / count(*) AS treated_share, avg(precedents) AS avg_precedents
FROM entries
GROUP BY start_year, cohort
