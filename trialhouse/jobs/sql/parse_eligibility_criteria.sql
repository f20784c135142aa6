WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
lines AS (
    SELECT nct_number,
           trim(unnest(string_split(eligibility_criteria, chr(10))), ' ' || chr(9) || chr(13)) AS line,
           generate_subscripts(string_split(eligibility_criteria, chr(10)), 1) AS place
    FROM studies
),
headed AS (
    SELECT *, if(strlen(line) = length(line),
                 nullif(regexp_extract(lower(line), '^((?:in|ex)clusion) criteria:?$', 1), ''),
                 NULL) AS heading,
           line <> '' AND heading IS NULL AS is_text
    FROM lines
),
marked AS (
    SELECT *, last_value(heading IGNORE NULLS) OVER in_text AS section,
           is_text AND (line LIKE '- %' OR NOT lag(is_text, 1, false) OVER in_text) AS is_first
    FROM headed
    WINDOW in_text AS (PARTITION BY nct_number ORDER BY place)
),
criteria AS (
    SELECT nct_number, position, section,
           regexp_replace(string_agg(line, ' ' ORDER BY place), '^- +', '') AS criterion
    FROM (
        SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY nct_number ORDER BY place) AS position
        FROM marked
        WHERE is_text
    )
    GROUP BY nct_number, position, section
)
SELECT *, count(DISTINCT nct_number) OVER (PARTITION BY section, criterion) AS studies_using
FROM criteria
