SELECT CAST(f.fold AS INTEGER) AS fold, v.license_no, v.label, v.prediction, v.experience, v.non_adu_proj_count,
       v.avg_construction_time, (v.license_no % 5 = f.fold) AS is_test
FROM (SELECT DISTINCT license_no, adu_performance_score AS label, w_avg_time_per_insp AS prediction, experience,
                      non_adu_proj_count, avg_construction_time
      FROM training_cohort) v
CROSS JOIN range(5) f(fold)
WHERE f.fold IN (SELECT DISTINCT license_no % 5 FROM training_cohort)
