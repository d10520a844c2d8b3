SELECT fold, method, rank, license_no FROM stand_in_rankings
WHERE method IN ('experience', 'non_adu_proj_count', 'avg_construction_time')
