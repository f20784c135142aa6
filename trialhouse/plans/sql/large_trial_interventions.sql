WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
first_interventions AS (
    SELECT * FROM interventions
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT intervention_type, count(intervention_type) AS intervention_count
FROM studies JOIN first_interventions USING (nct_number)
WHERE enrollment > 1000
GROUP BY ALL
HAVING count(arm_group_label) > 1
