SELECT nct_number, intervention_type, intervention_name, collaborator_agency,
       collaborator_agency_class
FROM interventions LEFT JOIN collaborators USING (nct_number)
WHERE intervention_type = 'Drug'
