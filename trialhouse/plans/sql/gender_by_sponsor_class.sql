WITH studies AS (
    SELECT * FROM clinical_studies_main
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
)
SELECT lead_sponsor_agency_class,
       count(*) FILTER (eligibility.eligibility_gender = 'Male') AS males_count,
       count(*) FILTER (eligibility.eligibility_gender = 'Female') AS females_count,
       count(*) FILTER (eligibility.eligibility_gender = 'All') AS all_count
FROM studies JOIN eligibility USING (nct_number)
WHERE lead_sponsor_agency_class IN ('Industry', 'NIH', 'U.S. Fed', 'Other')
GROUP BY ALL
