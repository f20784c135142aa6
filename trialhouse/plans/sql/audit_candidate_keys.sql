SELECT 'nct_number' AS column_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_values,
       (
           SELECT count(*)
           FROM (SELECT 1 FROM clinical_studies_main GROUP BY nct_number HAVING count(*) > 1)
       ) AS repeated_values,
       distinct_values = row_count AS is_key
FROM clinical_studies_main
UNION ALL
SELECT 'rank' AS column_name, count(*) AS row_count,
       count(DISTINCT rank) AS distinct_values,
       (
           SELECT count(*)
           FROM (SELECT 1 FROM clinical_studies_main GROUP BY rank HAVING count(*) > 1)
       ) AS repeated_values,
       distinct_values = row_count AS is_key
FROM clinical_studies_main
