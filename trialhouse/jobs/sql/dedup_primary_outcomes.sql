SELECT nct_number, measure, time_frame, safety_issue, description, serialid
FROM primary_outcomes
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
