SELECT shard_no, row_no,
       coalesce(TRY_CAST(regexp_replace(projects_2020, ' projects?', '', 'g') AS BIGINT), 0) AS projects_2020,
       coalesce(TRY_CAST(regexp_replace(projects_2019, ' projects?', '', 'g') AS BIGINT), 0) AS projects_2019,
       coalesce(TRY_CAST(regexp_replace(projects_2018, ' projects?', '', 'g') AS BIGINT), 0) AS projects_2018,
       coalesce(TRY_CAST(regexp_replace(projects_2017, ' projects?', '', 'g') AS BIGINT), 0) AS projects_2017,
       coalesce(TRY_CAST(regexp_replace(projects_2016, ' projects?', '', 'g') AS BIGINT), 0) AS projects_2016,
       coalesce(TRY_CAST(regexp_replace(home_additions, ' projects?', '', 'g') AS BIGINT), 0) AS home_additions,
       coalesce(TRY_CAST(regexp_replace(new_constructions, ' projects?', '', 'g') AS BIGINT), 0) AS new_constructions,
       coalesce(TRY_CAST(regexp_replace(kitchen_remodels, ' projects?', '', 'g') AS BIGINT), 0) AS kitchen_remodels,
       coalesce(TRY_CAST(regexp_replace(garage_constructions, ' projects?', '', 'g') AS BIGINT), 0) AS garage_constructions,
       coalesce(TRY_CAST(regexp_replace(cost_under_5k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_under_5k,
       coalesce(TRY_CAST(regexp_replace(cost_5k_20k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_5k_20k,
       coalesce(TRY_CAST(regexp_replace(cost_20k_50k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_20k_50k,
       coalesce(TRY_CAST(regexp_replace(cost_50k_100k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_50k_100k,
       coalesce(TRY_CAST(regexp_replace(cost_100k_250k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_100k_250k,
       coalesce(TRY_CAST(regexp_replace(cost_250k_500k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_250k_500k,
       coalesce(TRY_CAST(regexp_replace(cost_500k_1m, ' projects?', '', 'g') AS BIGINT), 0) AS cost_500k_1m
FROM profiles
