WITH studies AS (
    SELECT * FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
durations AS (
    SELECT if(nct_number IN (SELECT nct_number FROM birds_eye), 'pharma', 'other') AS cohort,
           overall_status,
           date_diff('month', date_trunc('month', start_date), date_trunc('month', if(
               overall_status IN ('Completed', 'Terminated'), completion_date, last_changed_date
           ))) AS months
    FROM studies
    WHERE overall_status IS DISTINCT FROM 'Withdrawn'
),
counts AS (
    SELECT cohort, months,
           sum(count(*)) OVER (PARTITION BY cohort ORDER BY months DESC)::BIGINT AS at_risk,
           count(*) FILTER (overall_status = 'Completed') AS completed,
           count(*) FILTER (overall_status = 'Terminated') AS terminated,
           count(*) - completed - terminated AS censored
    FROM durations
    WHERE months >= 0
    GROUP BY cohort, months
),
running AS (
    SELECT *, product(1 - (completed + terminated) / at_risk)
        OVER (PARTITION BY cohort ORDER BY months) AS running_share
    FROM counts
),
lagged AS (
    SELECT *, lag(running_share, 1, 1) OVER (PARTITION BY cohort ORDER BY months) AS earlier
    FROM running
)
SELECT * EXCLUDE (earlier),
       sum(earlier * completed / at_risk) OVER so_far AS completed_share,
       sum(earlier * terminated / at_risk) OVER so_far AS terminated_share
FROM lagged
WINDOW so_far AS (PARTITION BY cohort ORDER BY months)
