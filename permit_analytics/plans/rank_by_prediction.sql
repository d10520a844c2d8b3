SELECT s.license_no, s.prediction, s.rank, l.business_name, l.status AS license_status
FROM (SELECT license_no, w_avg_time_per_insp AS prediction,
             CAST(row_number() OVER (ORDER BY w_avg_time_per_insp, license_no) AS INTEGER) AS rank
      FROM scoring_cohort) s
LEFT JOIN licenses l ON l.license_no = s.license_no
