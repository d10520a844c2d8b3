SELECT f.*, m.permit_id, m.permit_type, m.issue_date, m.status_date, m.valuation, m.first_inspection_date,
       m.insp_count, m.construction_time, m.norm_construction_time,
       date_diff('day', DATE '2017-01-01', m.issue_date)
           / nullif((SELECT max(date_diff('day', DATE '2017-01-01', issue_date)) FROM measured_permits WHERE is_adu), 0)
           AS freshness_score,
       date_diff('day', DATE '2017-01-01', m.issue_date)
           / nullif((SELECT max(date_diff('day', DATE '2017-01-01', issue_date)) FROM measured_permits WHERE is_adu), 0)
           * m.norm_construction_time AS proj_final_score
FROM contractor_features_unfilled f
JOIN measured_permits m ON m.license_no = f.license_no AND m.is_adu
WHERE f.is_adu_builder
