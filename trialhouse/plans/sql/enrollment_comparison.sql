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
excluded_sponsors AS (
    SELECT sponsor FROM trials
    UNION SELECT lead_sponsor_agency FROM studies WHERE enrollment > 75000
),
covered AS (
    SELECT 'clinical studies main' AS dataset, enrollment FROM studies
    WHERE lead_sponsor_agency NOT IN (SELECT sponsor FROM excluded_sponsors)
    UNION ALL
    SELECT 'aero bird''s eye', enrollment FROM studies
    WHERE lead_sponsor_agency IN (SELECT sponsor FROM trials) AND enrollment <= 75000
    UNION ALL
    VALUES ('clinical studies main', NULL), ('aero bird''s eye', NULL)
)
SELECT dataset, min(enrollment) AS min_enrollment, max(enrollment) AS max_enrollment,
       avg(enrollment) AS avg_enrollment
FROM covered
GROUP BY dataset
