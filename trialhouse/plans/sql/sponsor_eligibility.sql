SELECT nct_number, eligibility_study_pop, eligibility_sampling_method, eligibility_criteria,
       eligibility_gender, eligibility_minimum_age, eligibility_maximum_age,
       eligibility_healthy_volunteers, name_title, organization, investigator_affiliation,
       investigator_full_name
FROM responsible_parties JOIN clinical_studies_main USING (nct_number)
WHERE type = 'Sponsor'
