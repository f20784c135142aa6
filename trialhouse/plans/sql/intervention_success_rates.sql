WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT intervention_type, phase, count(*) AS studies,
       count(*) FILTER (overall_status = 'Completed') AS completed,
       count(*) FILTER (overall_status = 'Terminated') AS terminated,
       completed / nullif(completed + terminated, 0) AS completion_rate,
       median(enrollment)::DOUBLE AS median_enrollment
FROM (SELECT DISTINCT nct_number, intervention_type FROM interventions)
JOIN studies USING (nct_number)
GROUP BY intervention_type, phase
