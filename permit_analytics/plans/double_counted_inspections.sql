WITH keyed AS (
    SELECT permit_id, inspection_date, inspection_type, inspection_result,
           count(*) FILTER (WHERE source = 'public') AS pub, count(*) FILTER (WHERE source = 'scraped') AS scr
    FROM union_inspections
    GROUP BY permit_id, inspection_date, inspection_type, inspection_result
)
SELECT permit_id, sum(pub) AS public_rows, sum(scr) AS scraped_rows,
       count(*) FILTER (WHERE pub > 0 AND scr > 0) AS shared_keys,
       count(*) FILTER (WHERE pub > 0 AND scr > 0 AND inspection_result = 'Approved') AS shared_approved
FROM keyed
GROUP BY permit_id
HAVING count(*) FILTER (WHERE pub > 0 AND scr > 0) > 0
