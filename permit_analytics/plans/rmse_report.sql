SELECT f.fold,
       sqrt(avg(CASE WHEN f.is_test THEN (f.prediction - f.label) ^ 2 END)) AS rmse_test,
       sqrt(avg(CASE WHEN NOT f.is_test THEN (f.prediction - f.label) ^ 2 END)) AS rmse_train,
       sqrt(avg(CASE WHEN f.is_test THEN (m.train_mean - f.label) ^ 2 END)) AS rmse_mean_baseline
FROM stand_in_folds f
JOIN (SELECT fold, avg(label) FILTER (WHERE NOT is_test) AS train_mean FROM stand_in_folds GROUP BY fold) m
  ON m.fold = f.fold
GROUP BY f.fold
HAVING count(*) FILTER (WHERE f.is_test) > 0
