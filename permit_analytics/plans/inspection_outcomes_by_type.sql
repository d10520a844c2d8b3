SELECT inspection_type, source, count(*) AS visits,
       count(*) FILTER (WHERE inspection_result = 'Approved') AS approved, count(DISTINCT permit_id) AS permits
FROM union_inspections
GROUP BY inspection_type, source
