WITH RECURSIVE studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
sponsors AS (
    SELECT nct_number, lower(trim(lead_sponsor_agency, ' ')) AS sponsor
    FROM studies
    WHERE sponsor <> ''
),
agencies AS (
    SELECT DISTINCT nct_number, lower(trim(collaborator_agency, ' ')) AS agency
    FROM collaborators
    WHERE agency <> ''
),
nodes AS (
    SELECT sponsor AS node FROM sponsors
    UNION SELECT agency FROM agencies SEMI JOIN studies USING (nct_number)
),
links AS (
    SELECT sponsor AS a, agency AS b FROM sponsors JOIN agencies USING (nct_number)
),
reaches(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT node, b FROM reaches JOIN (FROM links UNION SELECT b, a FROM links) ON a = other
)
SELECT node AS organisation, min(other) AS component, count(*) AS component_size
FROM reaches
GROUP BY node
