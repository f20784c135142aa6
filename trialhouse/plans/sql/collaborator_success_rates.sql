WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
agencies AS (
    SELECT DISTINCT nct_number, lower(trim(collaborator_agency, ' ')) AS agency
    FROM collaborators
    WHERE agency <> ''
)
SELECT agency, count(*) AS studies,
       count(*) FILTER (overall_status = 'Completed') AS completed,
       count(*) FILTER (overall_status = 'Terminated') AS terminated,
       completed / nullif(completed + terminated, 0) AS completion_rate
FROM agencies JOIN studies USING (nct_number)
GROUP BY agency
