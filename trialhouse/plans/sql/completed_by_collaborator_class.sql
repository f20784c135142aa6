WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
first_collaborators AS (
    SELECT * FROM collaborators
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT collaborator_agency_class, count(*) AS completed
FROM studies JOIN first_collaborators USING (nct_number)
WHERE overall_status = 'Completed'
GROUP BY ALL
