SELECT fold, CASE WHEN method = 'stand_in' THEN 'predicted' ELSE 'relevant' END AS list, rank, license_no
FROM stand_in_rankings WHERE method IN ('stand_in', 'relevant')
