WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
trials AS (
    SELECT * FROM birds_eye
    QUALIFY row_number() OVER (
        PARTITION BY nct_number ORDER BY sponsor, title, start_year, start_month, phase, condition
    ) = 1
),
favourites AS (
    SELECT condition, count(*) AS count FROM trials
    GROUP BY condition ORDER BY count DESC, condition NULLS FIRST LIMIT 10
)
SELECT 'aero bird''s eye' AS dataset, condition, count,
       count / (SELECT count(*) FROM trials) * 100 AS percent
FROM favourites
UNION ALL
SELECT 'clinical studies main', condition, count(*),
       count(*) / (SELECT count(*) FROM studies) * 100
FROM studies SEMI JOIN favourites USING (condition)
GROUP BY condition
