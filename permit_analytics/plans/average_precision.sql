SELECT a.fold, n.n_test, a.ap AS ap_at_10
FROM stand_in_ap a
JOIN (SELECT fold, count(*) AS n_test FROM stand_in_folds WHERE is_test GROUP BY fold) n ON n.fold = a.fold
WHERE a.method = 'stand_in'
