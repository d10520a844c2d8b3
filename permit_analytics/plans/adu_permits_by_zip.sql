SELECT z.zip_code, count(*) AS adu_permits, count(DISTINCT m.license_no) AS builders,
       avg(m.norm_construction_time) AS avg_norm
FROM measured_permits m
LEFT JOIN (SELECT permit_id, min(zip_code) AS zip_code FROM permits GROUP BY permit_id) z
       ON z.permit_id = m.permit_id
WHERE m.is_adu
GROUP BY z.zip_code
