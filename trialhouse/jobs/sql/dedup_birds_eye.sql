SELECT nct_number, sponsor, title, start_year, start_month, phase, condition
FROM birds_eye
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY sponsor, title, start_year, start_month, phase, condition
) = 1
