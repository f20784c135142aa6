WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
flagged AS (
    SELECT *, nct_number IN (SELECT nct_number FROM birds_eye) AS is_pharma FROM studies
),
sponsors AS (
    SELECT year(start_date) AS start_year, lower(trim(lead_sponsor_agency, ' ')) AS sponsor,
           count(*) AS led, count(*) FILTER (is_pharma) AS pharma_led
    FROM flagged
    WHERE lead_sponsor_agency_class = 'Industry' AND start_date IS NOT NULL AND sponsor <> ''
    GROUP BY start_year, sponsor
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start_year ORDER BY led DESC) AS place
    FROM sponsors
)
SELECT start_year, sum(led)::BIGINT AS studies, count(*) AS sponsors,
       sum(led) FILTER (place <= 10) / sum(led) AS top_ten_share,
       sum(led * led) / (sum(led) * sum(led)) AS concentration,
       sum(pharma_led) / sum(led) AS pharma_share
FROM ranked
GROUP BY start_year
