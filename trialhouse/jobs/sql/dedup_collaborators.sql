SELECT nct_number, collaborator_agency, collaborator_agency_class, serialid
FROM collaborators
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
