WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
pairs AS (
    SELECT sponsor, lead_sponsor_agency, count(DISTINCT nct_number) AS shared_trials
    FROM birds_eye JOIN studies USING (nct_number)
    WHERE sponsor IS NOT NULL AND lead_sponsor_agency IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       shared_trials / sum(shared_trials) OVER (PARTITION BY sponsor) AS share,
       row_number() OVER (
           PARTITION BY sponsor ORDER BY shared_trials DESC, lead_sponsor_agency
       ) = 1 AS is_main
FROM pairs
