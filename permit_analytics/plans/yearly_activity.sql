SELECT license_no, year, count(*) AS proj_count, avg(insp_count) AS avg_numb_insp,
       avg(norm_construction_time) AS performance
FROM (SELECT *, CAST(year(issue_date) AS INTEGER) AS year FROM measured_permits
      WHERE dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020)
GROUP BY license_no, year
