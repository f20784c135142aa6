SELECT nct_number, intervention_type, intervention_name, lead_sponsor_agency,
       lead_sponsor_agency_class, overall_official_last_name AS official_full_name,
       overall_official_affiliation
FROM interventions JOIN clinical_studies_main USING (nct_number)
WHERE intervention_type = 'Drug'
