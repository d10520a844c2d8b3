SELECT r.*, d.* EXCLUDE (license_no)
FROM contractor_rollup r
LEFT JOIN directory_features d ON d.license_no = r.license_no
WHERE r.non_adu_proj_count > 0
