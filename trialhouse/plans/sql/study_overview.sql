WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
outcomes AS (
    SELECT 'primary' AS outcome_kind, * EXCLUDE (serialid) FROM primary_outcomes
    UNION SELECT 'secondary', * EXCLUDE (serialid) FROM secondary_outcomes
    UNION SELECT 'other', * EXCLUDE (serialid) FROM other_outcomes
),
sites AS (
    SELECT DISTINCT * EXCLUDE (serialid) FROM locations
)
SELECT nct_number, overall_status, phase, lead_sponsor_agency_class,
       (
           SELECT count(DISTINCT arm_group_label)
           FROM arm_groups WHERE nct_number = study.nct_number
       ) AS arm_count,
       (
           SELECT count(DISTINCT intervention_name)
           FROM interventions WHERE nct_number = study.nct_number
       ) AS intervention_count,
       (
           SELECT count(*)
           FROM sites WHERE nct_number = study.nct_number
       ) AS site_count,
       (
           SELECT count(DISTINCT facility_country)
           FROM sites WHERE nct_number = study.nct_number
       ) AS country_count,
       (
           SELECT count(DISTINCT collaborator_agency)
           FROM collaborators WHERE nct_number = study.nct_number
       ) AS collaborator_count,
       (
           SELECT count(DISTINCT measure)
           FROM outcomes WHERE nct_number = study.nct_number
       ) AS measure_count,
       (
           SELECT count(DISTINCT measure)
           FROM outcomes WHERE nct_number = study.nct_number AND safety_issue
       ) AS safety_measure_count,
       (
           SELECT count(*) > 0
           FROM clinical_results WHERE nct_number = study.nct_number
       ) AS has_results,
       (
           SELECT count(*) > 0
           FROM birds_eye WHERE nct_number = study.nct_number
       ) AS is_pharma
FROM studies AS study
