SELECT CAST(year(issue_date) AS INTEGER) AS year, is_adu, count(*) AS permits,
       count(DISTINCT license_no) AS contractors, avg(norm_construction_time) AS avg_norm,
       avg(construction_time) AS avg_construction_time, avg(insp_count) AS avg_insp_count
FROM measured_permits WHERE issue_date IS NOT NULL
GROUP BY year(issue_date), is_adu
