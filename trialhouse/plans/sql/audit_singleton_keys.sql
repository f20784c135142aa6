WITH loaded AS (
    SELECT 'clinical_results' AS table_name, nct_number FROM clinical_results
    UNION ALL SELECT 'collaborators', nct_number FROM collaborators
    UNION ALL SELECT 'contacts', nct_number FROM contacts
    UNION ALL SELECT 'interventions', nct_number FROM interventions
)
SELECT table_name, nct_number, count(*) AS row_count FROM loaded GROUP BY ALL HAVING count(*) = 1
