SELECT nct_number, arm_group_label, arm_group_type, description, serialid
FROM arm_groups
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
