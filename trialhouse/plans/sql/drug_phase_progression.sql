WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
trials AS (
    SELECT DISTINCT lower(trim(intervention_name, ' ')) AS drug, right(phase, 1) AS stage,
           start_date::DATE AS day, nct_number IN (SELECT nct_number FROM birds_eye) AS is_pharma
    FROM studies JOIN interventions USING (nct_number)
    WHERE intervention_type = 'Drug' AND drug NOT IN ('', 'placebo') AND start_date IS NOT NULL
      AND phase IN ('Phase 1', 'Phase 2', 'Phase 3', 'Phase 4')
),
entries AS (
    SELECT * FROM trials WHERE stage < '4'
    QUALIFY row_number() OVER (PARTITION BY drug, stage ORDER BY day, is_pharma DESC) = 1
),
waits AS (
    SELECT e.drug, e.stage, e.is_pharma, min(t.day - e.day) AS days
    FROM entries e
    LEFT JOIN trials t ON t.drug = e.drug AND ascii(t.stage) = ascii(e.stage) + 1 AND t.day > e.day
    GROUP BY ALL
)
SELECT 'Phase ' || stage AS phase, if(is_pharma, 'pharma', 'other') AS cohort, count(*) AS drugs,
       count(days) AS advanced, count(days) / count(*) AS advance_rate,
       median(days::DOUBLE) AS median_days
FROM waits
GROUP BY ALL
