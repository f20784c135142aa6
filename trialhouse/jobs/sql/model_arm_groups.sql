SELECT nct_number, arm_group_label, arm_group_type, description, serialid
FROM arm_groups
