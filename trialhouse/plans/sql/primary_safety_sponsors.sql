SELECT nct_number, measure, safety_issue, lead_sponsor_agency, lead_sponsor_agency_class,
       overall_official_last_name AS official_full_name, overall_official_affiliation
FROM primary_outcomes JOIN clinical_studies_main USING (nct_number)
WHERE safety_issue
