SELECT nct_number, name_title, organization, type, investigator_affiliation,
       investigator_full_name, investigator_title, serialid
FROM responsible_parties
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
