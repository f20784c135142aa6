WITH records(table_name, nct_number, copies) AS (
    SELECT 'clinical_studies_main', nct_number, count(*) FROM clinical_studies_main
    GROUP BY nct_number, org_study_id, secondary_id, official_title, overall_status, enrollment,
             enrollment_type
    UNION ALL
    SELECT 'eligibility', nct_number, count(*) FROM clinical_studies_main
    GROUP BY nct_number, eligibility_study_pop, eligibility_sampling_method, eligibility_criteria,
             eligibility_gender
    UNION ALL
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
)
SELECT table_name, nct_number, count(*) AS repeated_records, sum(copies)::BIGINT AS repeated_rows,
       max(copies) AS max_copies
FROM records
WHERE nct_number IS NOT NULL AND copies > 1
GROUP BY ALL
