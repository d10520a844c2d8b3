SELECT permit_id, license_no, grp, days,
       days / nullif(max(days) OVER (PARTITION BY grp), 0) AS freshness_score,
       days / nullif(max(days) OVER (PARTITION BY grp), 0) * norm_construction_time AS proj_final_score
FROM (
    SELECT permit_id, license_no, norm_construction_time,
           CASE WHEN is_adu THEN 'adu' ELSE 'non_adu' END AS grp,
           CAST(CASE WHEN is_adu THEN date_diff('day', DATE '2017-01-01', issue_date)
                ELSE date_diff('day', DATE '2013-01-01', issue_date) END AS INTEGER) AS days
    FROM measured_permits
)
