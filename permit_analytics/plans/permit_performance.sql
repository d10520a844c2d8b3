SELECT *, CAST(construction_time AS DOUBLE) / insp_count AS norm_construction_time
FROM (SELECT *, CAST(date_diff('day', first_inspection_date, status_date) AS INTEGER) AS construction_time
      FROM inspection_features)
WHERE insp_count > 3 AND construction_time > 30 AND construction_time < 1000
