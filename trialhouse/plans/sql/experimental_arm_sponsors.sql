SELECT nct_number, arm_group_label, arm_group_type, description, lead_sponsor_agency,
       lead_sponsor_agency_class, overall_official_last_name AS official_full_name,
       overall_official_affiliation
FROM arm_groups JOIN clinical_studies_main USING (nct_number)
WHERE arm_group_type = 'Experimental'
