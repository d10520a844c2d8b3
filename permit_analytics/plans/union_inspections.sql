SELECT replace(permit_ref, ' ', '-') AS permit_id,
       CASE WHEN regexp_full_match(trim(inspection_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(inspection_date), '%m/%d/%Y') AS DATE) END AS inspection_date,
       inspection_type, inspection_result, 'public' AS source
FROM inspections
UNION ALL
SELECT permit_id,
       CASE WHEN regexp_full_match(trim(date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END AS inspection_date,
       section AS inspection_type, status AS inspection_result, 'scraped' AS source
FROM inspection_requests
