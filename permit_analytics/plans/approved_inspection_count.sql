SELECT permit_id, count(*) AS insp_count
FROM union_inspections
WHERE inspection_result = 'Approved'
GROUP BY permit_id
