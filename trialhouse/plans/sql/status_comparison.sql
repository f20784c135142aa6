WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
listed AS (
    SELECT * FROM studies SEMI JOIN birds_eye USING (nct_number)
),
common AS (
    SELECT overall_status, count(*) AS count FROM studies
    GROUP BY ALL HAVING count(*) * 50 > (SELECT count(*) FROM studies)
)
SELECT 'clinical studies main' AS dataset, overall_status, count,
       count / (SELECT count(*) FROM studies) * 100 AS percent
FROM common
UNION ALL
SELECT 'aero bird''s eye', overall_status, count(*),
       count(*) / (SELECT count(*) FROM listed) * 100
FROM listed SEMI JOIN common USING (overall_status)
GROUP BY overall_status
