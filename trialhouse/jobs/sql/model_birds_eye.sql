SELECT nct_number, sponsor, title, start_year, start_month, phase, condition
FROM birds_eye
