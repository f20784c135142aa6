SELECT nct_number, measure, time_frame, safety_issue, description, serialid
FROM primary_outcomes
