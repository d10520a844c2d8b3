SELECT t.*, f.inspection_date AS first_inspection_date, a.insp_count
FROM tag_permits t
JOIN approved_inspection_count a ON a.permit_id = t.permit_id
JOIN first_inspection f ON f.permit_id = t.permit_id
