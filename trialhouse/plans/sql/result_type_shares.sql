SELECT type, count(*) AS results, count(DISTINCT nct_number) AS studies,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT nct_number, type, title, time_frame FROM clinical_results)
GROUP BY type
