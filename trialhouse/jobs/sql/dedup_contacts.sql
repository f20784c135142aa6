SELECT nct_number, last_name, phone, phone_ext, email, serialid
FROM contacts
QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
