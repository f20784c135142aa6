SELECT nct_number, org_study_id, secondary_id, official_title, brief_summary, overall_status,
       enrollment, enrollment_type, start_date::DATE AS start_date,
       completion_date::DATE AS completion_date, condition, number_of_arms, number_of_groups,
       phase, study_type, study_design, first_received_date::DATE AS first_received_date,
       verification_date::DATE AS verification_date, lead_sponsor_agency,
       lead_sponsor_agency_class, overall_official_last_name AS official_full_name,
       overall_official_affiliation, serialid
FROM clinical_studies_main
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
