WITH parts AS (
    SELECT nct_number, serialid, coalesce(removed, false) AS removed,
           trim(unnest(string_split(country, ',')), ' ') AS part,
           generate_subscripts(string_split(country, ','), 1) AS place
    FROM (SELECT DISTINCT * FROM country_lists WHERE nct_number IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (part NOT LIKE '% of' AND part NOT LIKE '% of the')
        OVER (PARTITION BY serialid ORDER BY place) AS number
    FROM parts
    WHERE part <> ''
),
mentions AS (
    SELECT nct_number, removed, string_agg(part, ', ' ORDER BY place) AS country
    FROM numbered
    GROUP BY nct_number, serialid, removed, number
)
SELECT country, count(DISTINCT nct_number) FILTER (NOT removed) AS listed_studies,
       count(DISTINCT nct_number) FILTER (removed) AS removed_studies,
       count(DISTINCT nct_number) - listed_studies AS withdrawn_studies,
       withdrawn_studies / count(DISTINCT nct_number) AS withdrawal_rate
FROM mentions
GROUP BY country
