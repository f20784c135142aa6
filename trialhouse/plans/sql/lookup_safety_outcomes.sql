(
    SELECT 'primary_outcomes' AS table_name, *
    FROM primary_outcomes
    WHERE measure = 'Safety' AND safety_issue
    ORDER BY nct_number NULLS FIRST, measure NULLS FIRST, time_frame NULLS FIRST,
             safety_issue NULLS FIRST, description NULLS FIRST, serialid NULLS FIRST
    LIMIT 10
)
UNION ALL
(
    SELECT 'secondary_outcomes' AS table_name, *
    FROM secondary_outcomes
    WHERE measure = 'Adverse events' AND safety_issue
    ORDER BY nct_number NULLS FIRST, measure NULLS FIRST, time_frame NULLS FIRST,
             safety_issue NULLS FIRST, description NULLS FIRST, serialid NULLS FIRST
    LIMIT 10
)
UNION ALL
(
    SELECT 'other_outcomes' AS table_name, *
    FROM other_outcomes
    WHERE measure = 'Adverse events' AND safety_issue
    ORDER BY nct_number NULLS FIRST, measure NULLS FIRST, time_frame NULLS FIRST,
             safety_issue NULLS FIRST, outcome_description NULLS FIRST, serialid NULLS FIRST
    LIMIT 10
)
