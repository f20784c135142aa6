WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
hosted AS (
    SELECT nct_number, facility_country, count(*) AS sites
    FROM (SELECT DISTINCT * EXCLUDE (serialid) FROM locations)
    GROUP BY ALL
)
SELECT facility_country, sum(sites)::BIGINT AS study_sites, count(*) AS studies,
       count(*) FILTER (overall_status = 'Completed') AS completed,
       count(*) FILTER (overall_status = 'Terminated') AS terminated,
       completed / nullif(completed + terminated, 0) AS completion_rate
FROM hosted JOIN studies USING (nct_number)
GROUP BY facility_country
