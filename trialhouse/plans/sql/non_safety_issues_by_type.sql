WITH first_results AS (
    SELECT * FROM clinical_results
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
)
SELECT type, count(*) AS non_safety_issue FROM first_results WHERE NOT safety_issue GROUP BY type
