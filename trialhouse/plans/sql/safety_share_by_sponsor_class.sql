WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
outcomes AS (
    SELECT 'primary' AS outcome_kind, * EXCLUDE (serialid) FROM primary_outcomes
    UNION SELECT 'secondary', * EXCLUDE (serialid) FROM secondary_outcomes
    UNION SELECT 'other', * EXCLUDE (serialid) FROM other_outcomes
)
SELECT outcome_kind, lead_sponsor_agency_class, count(DISTINCT nct_number) AS studies,
       count(*) FILTER (safety_issue) AS flagged,
       count(*) FILTER (NOT safety_issue) AS unflagged,
       count(*) FILTER (safety_issue IS NULL) AS unstated,
       flagged / nullif(flagged + unflagged, 0) AS safety_share
FROM outcomes JOIN studies USING (nct_number)
GROUP BY outcome_kind, lead_sponsor_agency_class
