SELECT fold, method, sum(CASE WHEN hit THEN seen / rank ELSE 0 END) / 10 AS ap
FROM (
    SELECT r.fold, r.method, r.rank, rel.license_no IS NOT NULL AS hit,
           sum(CAST(rel.license_no IS NOT NULL AS INTEGER)) OVER (PARTITION BY r.fold, r.method ORDER BY r.rank) AS seen
    FROM stand_in_rankings r
    LEFT JOIN stand_in_rankings rel ON rel.method = 'relevant' AND rel.fold = r.fold AND rel.license_no = r.license_no
    WHERE r.method <> 'relevant'
)
GROUP BY fold, method
