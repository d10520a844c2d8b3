SELECT method, CAST(count(*) AS INTEGER) AS folds, avg(ap) AS mean_ap_at_10 FROM stand_in_ap GROUP BY method
