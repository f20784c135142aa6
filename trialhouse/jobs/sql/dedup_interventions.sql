SELECT nct_number, intervention_type, intervention_name, arm_group_label, serialid
FROM interventions
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
