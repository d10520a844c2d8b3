SELECT permit_ref, inspection_date, inspection_type, inspection_result
FROM inspections
