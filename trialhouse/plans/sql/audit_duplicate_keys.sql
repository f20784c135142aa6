WITH loaded AS (
    SELECT 'clinical_studies_main' AS table_name, nct_number FROM clinical_studies_main
    UNION ALL SELECT 'arm_groups', nct_number FROM arm_groups
    UNION ALL SELECT 'clinical_results', nct_number FROM clinical_results
    UNION ALL SELECT 'collaborators', nct_number FROM collaborators
    UNION ALL SELECT 'contacts', nct_number FROM contacts
    UNION ALL SELECT 'interventions', nct_number FROM interventions
    UNION ALL SELECT 'locations', nct_number FROM locations
    UNION ALL SELECT 'primary_outcomes', nct_number FROM primary_outcomes
    UNION ALL SELECT 'secondary_outcomes', nct_number FROM secondary_outcomes
    UNION ALL SELECT 'other_outcomes', nct_number FROM other_outcomes
    UNION ALL SELECT 'responsible_parties', nct_number FROM responsible_parties
    UNION ALL SELECT 'birds_eye', nct_number FROM birds_eye
)
SELECT table_name, nct_number, count(*) AS row_count FROM loaded GROUP BY ALL HAVING count(*) > 1
