SELECT nct_number, type, title, time_frame, safety_issue, results_population, serialid
FROM clinical_results
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
