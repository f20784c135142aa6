WITH names(table_name) AS (
    VALUES ('arm_groups'), ('clinical_results'), ('collaborators'), ('contacts'),
           ('interventions'), ('locations'), ('primary_outcomes'), ('secondary_outcomes'),
           ('other_outcomes'), ('responsible_parties')
),
records(table_name, nct_number, copies) AS (
    SELECT 'arm_groups', nct_number, count(*) FROM arm_groups
    GROUP BY nct_number, arm_group_label, arm_group_type
    UNION ALL
    SELECT 'clinical_results', nct_number, count(*) FROM clinical_results
    GROUP BY nct_number, type, title, time_frame
    UNION ALL
    SELECT 'collaborators', nct_number, count(*) FROM collaborators
    GROUP BY nct_number, collaborator_agency, collaborator_agency_class
    UNION ALL
    SELECT 'contacts', nct_number, count(*) FROM contacts
    GROUP BY nct_number, last_name, phone, phone_ext, email
    UNION ALL
    SELECT 'interventions', nct_number, count(*) FROM interventions
    GROUP BY nct_number, intervention_type, intervention_name, arm_group_label
    UNION ALL
    SELECT 'locations', nct_number, count(*) FROM locations
    GROUP BY nct_number, facility_name, facility_city, facility_state, facility_zip,
             facility_country
    UNION ALL
    SELECT 'primary_outcomes', nct_number, count(*) FROM primary_outcomes
    GROUP BY nct_number, measure, time_frame, safety_issue, description
    UNION ALL
    SELECT 'secondary_outcomes', nct_number, count(*) FROM secondary_outcomes
    GROUP BY nct_number, measure, time_frame, safety_issue, description
    UNION ALL
    SELECT 'other_outcomes', nct_number, count(*) FROM other_outcomes
    GROUP BY nct_number, measure, time_frame, safety_issue, outcome_description
    UNION ALL
    SELECT 'responsible_parties', nct_number, count(*) FROM responsible_parties
    GROUP BY nct_number, name_title, organization, type, investigator_affiliation,
             investigator_full_name, investigator_title
),
per_key AS (
    SELECT table_name, sum(copies) AS n, count(*) AS distinct_records
    FROM records
    GROUP BY table_name, nct_number
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(distinct_records), 0)::BIGINT AS record_count,
       count(n) AS kept_rows,
       row_count - record_count AS duplicate_rows,
       record_count - kept_rows AS lost_records,
       count(*) FILTER (distinct_records > 1) AS affected_keys
FROM names LEFT JOIN per_key USING (table_name)
GROUP BY table_name
