SELECT license_no, business_name, business_type, city, zip_code, classifications, issue_date, expiration_date,
       status
FROM licenses
