WITH versions AS (
    SELECT license_no, count(*) AS n, min(shard_no) AS lo, max(shard_no) AS hi
    FROM profiles WHERE license_no IS NOT NULL
    GROUP BY license_no, status, insurer, insured_up_to, bonded_agent, bonded_value, workers_comp_value,
             workers_comp, numb_permits, numb_revs, rate, projects_2020, projects_2019, projects_2018,
             projects_2017, projects_2016, home_additions, new_constructions, kitchen_remodels,
             garage_constructions, cost_under_5k, cost_5k_20k, cost_20k_50k, cost_50k_100k, cost_100k_250k,
             cost_250k_500k, cost_500k_1m
)
SELECT license_no, sum(n) AS rows, count(*) AS versions, min(lo) AS first_shard, max(hi) AS last_shard
FROM versions GROUP BY license_no HAVING count(*) >= 2
