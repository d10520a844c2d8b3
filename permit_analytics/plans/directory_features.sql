SELECT coalesce(license_no, 0) AS license_no, coalesce(numb_revs, 0) AS numb_revs,
       coalesce(rate, 0.0) AS rate,
       coalesce(TRY_CAST(regexp_replace(home_additions, ' projects?', '', 'g') AS BIGINT), 0) AS home_additions,
       coalesce(TRY_CAST(regexp_replace(new_constructions, ' projects?', '', 'g') AS BIGINT), 0) AS new_constructions,
       coalesce(TRY_CAST(regexp_replace(garage_constructions, ' projects?', '', 'g') AS BIGINT), 0) AS garage_constructions,
       coalesce(TRY_CAST(regexp_replace(cost_under_5k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_under_5k,
       coalesce(TRY_CAST(regexp_replace(cost_5k_20k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_5k_20k,
       coalesce(TRY_CAST(regexp_replace(cost_20k_50k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_20k_50k,
       coalesce(TRY_CAST(regexp_replace(cost_50k_100k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_50k_100k,
       coalesce(TRY_CAST(regexp_replace(cost_250k_500k, ' projects?', '', 'g') AS BIGINT), 0) AS cost_250k_500k
FROM dedupe_profiles
