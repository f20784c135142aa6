WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
ended AS (
    SELECT nct_number, lower(trim(lead_sponsor_agency, ' ')) AS sponsor, overall_status, enrollment,
           EXISTS (FROM clinical_results r WHERE r.nct_number = s.nct_number) AS is_posted,
           EXISTS (FROM results_reference r WHERE r.nct_number = s.nct_number) AS is_published
    FROM studies s
    WHERE overall_status IN ('Completed', 'Terminated') AND trim(lead_sponsor_agency, ' ') <> ''
),
papers AS (
    SELECT sponsor, overall_status, count(DISTINCT pmid) AS publications
    FROM ended LEFT JOIN results_reference USING (nct_number)
    GROUP BY ALL
)
SELECT sponsor, overall_status, count(*) AS studies, count(*) FILTER (is_posted) AS posted,
       count(*) FILTER (is_published) AS published,
       count(*) FILTER (NOT is_posted AND NOT is_published) AS undisclosed,
       undisclosed / count(*) AS undisclosed_share,
       coalesce(sum(enrollment) FILTER (NOT is_posted AND NOT is_published), 0)::BIGINT
           AS undisclosed_enrollment,
       publications
FROM ended JOIN papers USING (sponsor, overall_status)
GROUP BY sponsor, overall_status, publications
