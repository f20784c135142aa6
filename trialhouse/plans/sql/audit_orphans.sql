WITH loaded AS (
    SELECT 'arm_groups' AS table_name, nct_number, serialid FROM arm_groups
    UNION ALL SELECT 'clinical_results', nct_number, serialid FROM clinical_results
    UNION ALL SELECT 'collaborators', nct_number, serialid FROM collaborators
    UNION ALL SELECT 'contacts', nct_number, serialid FROM contacts
    UNION ALL SELECT 'interventions', nct_number, serialid FROM interventions
    UNION ALL SELECT 'locations', nct_number, serialid FROM locations
    UNION ALL SELECT 'primary_outcomes', nct_number, serialid FROM primary_outcomes
    UNION ALL SELECT 'secondary_outcomes', nct_number, serialid FROM secondary_outcomes
    UNION ALL SELECT 'other_outcomes', nct_number, serialid FROM other_outcomes
    UNION ALL SELECT 'responsible_parties', nct_number, serialid FROM responsible_parties
)
SELECT table_name, nct_number, min(serialid) AS serialid, count(*) AS staging_rows
FROM loaded ANTI JOIN clinical_studies_main USING (nct_number)
GROUP BY ALL
