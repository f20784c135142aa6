SELECT nct_number, overall_status, enrollment,
       first_value(overall_status) OVER newest_first AS newest_overall_status,
       first_value(enrollment) OVER newest_first AS newest_enrollment,
       first_value(last_changed_date) OVER newest_first AS last_changed_date
FROM clinical_studies_main
WINDOW newest_first AS (
    PARTITION BY nct_number ORDER BY last_changed_date DESC NULLS LAST, serialid DESC
)
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
    AND (overall_status IS DISTINCT FROM newest_overall_status
         OR enrollment IS DISTINCT FROM newest_enrollment)
