SELECT permit_id, license_no, permit_type, issue_date, status_date, valuation, is_adu, first_inspection_date,
       insp_count, construction_time, norm_construction_time
FROM permit_performance
WHERE norm_construction_time BETWEEN 8 AND 50
