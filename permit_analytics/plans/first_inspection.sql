SELECT permit_id, inspection_date, inspection_type, inspection_result, source
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY permit_id
        ORDER BY inspection_date ASC NULLS LAST, CASE WHEN source = 'public' THEN 0 ELSE 1 END,
                 inspection_result ASC NULLS LAST, inspection_type ASC NULLS LAST) AS rn
    FROM union_inspections
) WHERE rn = 1
