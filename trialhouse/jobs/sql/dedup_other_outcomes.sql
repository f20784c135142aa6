SELECT nct_number, measure, time_frame, safety_issue, outcome_description AS description,
       serialid
FROM other_outcomes
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
