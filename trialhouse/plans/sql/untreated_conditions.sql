WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
described AS (
    SELECT nct_number, lower(trim(condition, ' ')) AS condition,
           nct_number IN (
               SELECT nct_number FROM interventions
               WHERE intervention_type = 'Drug' AND nct_number IS NOT NULL
           ) AS is_drug,
           coalesce(overall_status = 'Completed' AND phase IN ('Phase 3', 'Phase 4'), false) AS is_late
    FROM studies
    WHERE trim(condition, ' ') <> ''
),
untreated AS (
    SELECT d.condition, count(DISTINCT d.nct_number) AS studies,
           count(DISTINCT d.nct_number) FILTER (is_drug) AS drug_studies,
           count(DISTINCT b.nct_number) FILTER (is_drug) AS pharma_drug_studies,
           count(DISTINCT b.sponsor) FILTER (is_drug) AS firms
    FROM described d LEFT JOIN birds_eye b ON d.nct_number = b.nct_number
    GROUP BY d.condition
    HAVING NOT bool_or(is_drug AND is_late)
)
SELECT *, pharma_drug_studies > 0 AS entered,
       avg((pharma_drug_studies > 0)::INT) OVER () AS entered_share
FROM untreated
