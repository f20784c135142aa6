SELECT nct_number, facility_name, facility_city, facility_state, facility_zip, facility_country,
       min(serialid) AS serialid
FROM locations
GROUP BY ALL
