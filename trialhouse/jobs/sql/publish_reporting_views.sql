WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
first_collaborators AS (
    SELECT * FROM collaborators
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
eligibility AS (
    SELECT nct_number, eligibility_gender FROM clinical_studies_main
    QUALIFY row_number() OVER (
        PARTITION BY nct_number
        ORDER BY eligibility_study_pop, eligibility_sampling_method, eligibility_criteria,
                 eligibility_gender, eligibility_minimum_age, eligibility_maximum_age,
                 eligibility_healthy_volunteers
    ) = 1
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
),
listed AS (
    SELECT * FROM studies SEMI JOIN birds_eye USING (nct_number)
),
common AS (
    SELECT overall_status, count(*) AS count FROM studies
    GROUP BY ALL HAVING count(*) * 50 > (SELECT count(*) FROM studies)
),
favourites AS (
    SELECT condition, count(*) AS count FROM trials
    GROUP BY condition ORDER BY count DESC, condition NULLS FIRST LIMIT 10
),
v_completed_cases AS (
    SELECT collaborator_agency_class, count(*) AS completed
    FROM studies JOIN first_collaborators USING (nct_number)
    WHERE overall_status = 'Completed'
    GROUP BY ALL
),
v_terminated_cases AS (
    SELECT collaborator_agency_class, count(*) AS terminated
    FROM studies JOIN first_collaborators USING (nct_number)
    WHERE overall_status = 'Terminated'
    GROUP BY ALL
),
v_eligibility_gender_count AS (
    SELECT lead_sponsor_agency_class,
           count(*) FILTER (eligibility.eligibility_gender = 'Male') AS males_count,
           count(*) FILTER (eligibility.eligibility_gender = 'Female') AS females_count,
           count(*) FILTER (eligibility.eligibility_gender = 'All') AS all_count
    FROM studies JOIN eligibility USING (nct_number)
    WHERE lead_sponsor_agency_class IN ('Industry', 'NIH', 'U.S. Fed', 'Other')
    GROUP BY ALL
),
v_avg_enrollment AS (
    SELECT dataset, min(enrollment) AS min_enrollment, max(enrollment) AS max_enrollment,
           avg(enrollment) AS avg_enrollment
    FROM covered
    GROUP BY dataset
),
v_status AS (
    SELECT 'clinical studies main' AS dataset, overall_status, count,
           count / (SELECT count(*) FROM studies) * 100 AS percent
    FROM common
    UNION ALL
    SELECT 'aero bird''s eye', overall_status, count(*),
           count(*) / (SELECT count(*) FROM listed) * 100
    FROM listed SEMI JOIN common USING (overall_status)
    GROUP BY overall_status
),
v_conditions AS (
    SELECT 'aero bird''s eye' AS dataset, condition, count,
           count / (SELECT count(*) FROM trials) * 100 AS percent
    FROM favourites
    UNION ALL
    SELECT 'clinical studies main', condition, count(*),
           count(*) / (SELECT count(*) FROM studies) * 100
    FROM studies SEMI JOIN favourites USING (condition)
    GROUP BY condition
),
figures(view_name, dataset, category, metric, value) AS (
    SELECT 'v_completed_cases', NULL, collaborator_agency_class, 'completed', completed
    FROM v_completed_cases
    UNION ALL
    SELECT 'v_terminated_cases', NULL, collaborator_agency_class, 'terminated', terminated
    FROM v_terminated_cases
    UNION ALL
    SELECT 'v_eligibility_gender_count', NULL, lead_sponsor_agency_class, 'males_count', males_count
    FROM v_eligibility_gender_count
    UNION ALL
    SELECT 'v_eligibility_gender_count', NULL, lead_sponsor_agency_class, 'females_count',
           females_count
    FROM v_eligibility_gender_count
    UNION ALL
    SELECT 'v_eligibility_gender_count', NULL, lead_sponsor_agency_class, 'all_count', all_count
    FROM v_eligibility_gender_count
    UNION ALL
    SELECT 'v_avg_enrollment', dataset, NULL, 'min_enrollment', min_enrollment
    FROM v_avg_enrollment
    UNION ALL
    SELECT 'v_avg_enrollment', dataset, NULL, 'max_enrollment', max_enrollment
    FROM v_avg_enrollment
    UNION ALL
    SELECT 'v_avg_enrollment', dataset, NULL, 'avg_enrollment', avg_enrollment
    FROM v_avg_enrollment
    UNION ALL
    SELECT 'v_status', dataset, overall_status, 'count', count
    FROM v_status
    UNION ALL
    SELECT 'v_status', dataset, overall_status, 'percent', percent
    FROM v_status
    UNION ALL
    SELECT 'v_conditions', dataset, condition, 'count', count
    FROM v_conditions
    UNION ALL
    SELECT 'v_conditions', dataset, condition, 'percent', percent
    FROM v_conditions
)
SELECT view_name, dataset, category, metric, value::DOUBLE AS value FROM figures
