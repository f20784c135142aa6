(
    SELECT 'experimental_arm_sponsors' AS listing, record.serialid,
           to_json(struct_pack(
               nct_number, arm_group_label, arm_group_type, description, lead_sponsor_agency,
               lead_sponsor_agency_class, official_full_name := overall_official_last_name,
               overall_official_affiliation
           ))::VARCHAR AS record
    FROM arm_groups AS record JOIN clinical_studies_main USING (nct_number)
    WHERE arm_group_type = 'Experimental'
    ORDER BY record.serialid, nct_number NULLS FIRST, arm_group_label NULLS FIRST,
             arm_group_type NULLS FIRST, description NULLS FIRST,
             lead_sponsor_agency NULLS FIRST, lead_sponsor_agency_class NULLS FIRST,
             overall_official_last_name NULLS FIRST, overall_official_affiliation NULLS FIRST
    LIMIT 12
)
UNION ALL
(
    SELECT 'drug_sponsors' AS listing, record.serialid,
           to_json(struct_pack(
               nct_number, intervention_type, intervention_name, lead_sponsor_agency,
               lead_sponsor_agency_class, official_full_name := overall_official_last_name,
               overall_official_affiliation
           ))::VARCHAR AS record
    FROM interventions AS record JOIN clinical_studies_main USING (nct_number)
    WHERE intervention_type = 'Drug'
    ORDER BY record.serialid, nct_number NULLS FIRST, intervention_type NULLS FIRST,
             intervention_name NULLS FIRST, lead_sponsor_agency NULLS FIRST,
             lead_sponsor_agency_class NULLS FIRST, overall_official_last_name NULLS FIRST,
             overall_official_affiliation NULLS FIRST
    LIMIT 12
)
UNION ALL
(
    SELECT 'primary_safety_sponsors' AS listing, record.serialid,
           to_json(struct_pack(
               nct_number, measure, safety_issue, lead_sponsor_agency,
               lead_sponsor_agency_class, official_full_name := overall_official_last_name,
               overall_official_affiliation
           ))::VARCHAR AS record
    FROM primary_outcomes AS record JOIN clinical_studies_main USING (nct_number)
    WHERE safety_issue
    ORDER BY record.serialid, nct_number NULLS FIRST, measure NULLS FIRST,
             safety_issue NULLS FIRST, lead_sponsor_agency NULLS FIRST,
             lead_sponsor_agency_class NULLS FIRST, overall_official_last_name NULLS FIRST,
             overall_official_affiliation NULLS FIRST
    LIMIT 12
)
UNION ALL
(
    SELECT 'secondary_safety_sponsors' AS listing, record.serialid,
           to_json(struct_pack(
               nct_number, measure, safety_issue, lead_sponsor_agency,
               lead_sponsor_agency_class, official_full_name := overall_official_last_name,
               overall_official_affiliation
           ))::VARCHAR AS record
    FROM secondary_outcomes AS record JOIN clinical_studies_main USING (nct_number)
    WHERE safety_issue
    ORDER BY record.serialid, nct_number NULLS FIRST, measure NULLS FIRST,
             safety_issue NULLS FIRST, lead_sponsor_agency NULLS FIRST,
             lead_sponsor_agency_class NULLS FIRST, overall_official_last_name NULLS FIRST,
             overall_official_affiliation NULLS FIRST
    LIMIT 12
)
UNION ALL
(
    SELECT 'drug_collaborators' AS listing, record.serialid,
           to_json(struct_pack(
               nct_number, intervention_type, intervention_name, collaborator_agency,
               collaborator_agency_class
           ))::VARCHAR AS record
    FROM interventions AS record LEFT JOIN collaborators USING (nct_number)
    WHERE intervention_type = 'Drug'
    ORDER BY record.serialid, nct_number NULLS FIRST, intervention_type NULLS FIRST,
             intervention_name NULLS FIRST, collaborator_agency NULLS FIRST,
             collaborator_agency_class NULLS FIRST
    LIMIT 12
)
UNION ALL
(
    SELECT 'sponsor_eligibility' AS listing, record.serialid,
           to_json(struct_pack(
               nct_number, eligibility_study_pop, eligibility_sampling_method,
               eligibility_criteria, eligibility_gender, eligibility_minimum_age,
               eligibility_maximum_age, eligibility_healthy_volunteers, name_title,
               organization, investigator_affiliation, investigator_full_name
           ))::VARCHAR AS record
    FROM responsible_parties AS record JOIN clinical_studies_main USING (nct_number)
    WHERE type = 'Sponsor'
    ORDER BY record.serialid, nct_number NULLS FIRST, eligibility_study_pop NULLS FIRST,
             eligibility_sampling_method NULLS FIRST, eligibility_criteria NULLS FIRST,
             eligibility_gender NULLS FIRST, eligibility_minimum_age NULLS FIRST,
             eligibility_maximum_age NULLS FIRST, eligibility_healthy_volunteers NULLS FIRST,
             name_title NULLS FIRST, organization NULLS FIRST,
             investigator_affiliation NULLS FIRST, investigator_full_name NULLS FIRST
    LIMIT 12
)
