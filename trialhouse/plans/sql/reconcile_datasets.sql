WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
trials AS (
    SELECT * FROM birds_eye
    QUALIFY row_number() OVER (
        PARTITION BY nct_number ORDER BY sponsor, title, start_year, start_month, phase, condition
    ) = 1
)
SELECT nct_number, sponsor,
       studies.nct_number IS NOT NULL AS in_registry,
       sponsor = lead_sponsor_agency AS same_sponsor,
       trials.phase = studies.phase AS same_phase,
       trials.condition = studies.condition AS same_condition,
       (start_year = year(start_date))::INT + (start_month = month(start_date))::INT = 2
           AS same_start
FROM trials LEFT JOIN studies USING (nct_number)
