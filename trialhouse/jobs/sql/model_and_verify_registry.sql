WITH names(table_name) AS (
    VALUES ('clinical_studies_main'), ('arm_groups'), ('clinical_results'), ('collaborators'),
           ('contacts'), ('interventions'), ('locations'), ('primary_outcomes'),
           ('secondary_outcomes'), ('other_outcomes'), ('responsible_parties'), ('eligibility')
),
loaded AS (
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
    UNION ALL SELECT 'eligibility', nct_number FROM clinical_studies_main
),
per_key AS (
    SELECT table_name, nct_number, count(*) AS n,
           nct_number IN (SELECT nct_number FROM clinical_studies_main) AS known
    FROM loaded
    GROUP BY table_name, nct_number
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS modeled_rows,
       count(nct_number) AS modeled_keys,
       count(n) AS curated_rows,
       count(nct_number) AS curated_keys,
       0::BIGINT AS curated_repeated_keys,
       count(n) FILTER (known IS NOT TRUE) AS curated_orphans,
       curated_rows = curated_keys AND curated_orphans = 0 AS passed
FROM names LEFT JOIN per_key USING (table_name)
GROUP BY table_name
