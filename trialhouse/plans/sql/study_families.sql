WITH RECURSIVE studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
nodes AS (
    SELECT nct_number AS node FROM studies
),
links AS (
    SELECT original.nct_number AS a, follow_up.nct_number AS b
    FROM studies AS original JOIN studies AS follow_up USING (lead_sponsor_agency)
    WHERE follow_up.secondary_id = original.org_study_id
      AND lead_sponsor_agency <> '' AND original.org_study_id <> ''
),
reaches(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT node, b FROM reaches JOIN (FROM links UNION SELECT b, a FROM links) ON a = other
)
SELECT node AS nct_number, min(other) AS family_id, count(*) AS family_size
FROM reaches
GROUP BY node
