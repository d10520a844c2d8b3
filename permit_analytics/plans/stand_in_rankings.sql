SELECT fold, method, CAST(rank AS INTEGER) AS rank, license_no FROM (
    SELECT fold, 'stand_in' AS method, license_no,
           row_number() OVER (PARTITION BY fold ORDER BY prediction, license_no) AS rank
    FROM stand_in_folds WHERE is_test
    UNION ALL
    SELECT fold, 'experience', license_no,
           row_number() OVER (PARTITION BY fold ORDER BY experience DESC, license_no) FROM stand_in_folds WHERE is_test
    UNION ALL
    SELECT fold, 'non_adu_proj_count', license_no,
           row_number() OVER (PARTITION BY fold ORDER BY non_adu_proj_count DESC, license_no)
    FROM stand_in_folds WHERE is_test
    UNION ALL
    SELECT fold, 'avg_construction_time', license_no,
           row_number() OVER (PARTITION BY fold ORDER BY avg_construction_time DESC, license_no)
    FROM stand_in_folds WHERE is_test
    UNION ALL
    SELECT fold, 'relevant', license_no, row_number() OVER (PARTITION BY fold ORDER BY label, license_no)
    FROM stand_in_folds WHERE is_test
) WHERE rank <= 10
