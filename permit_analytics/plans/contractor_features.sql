SELECT license_no,
       is_adu_builder,
       coalesce(adu_performance_score, 0) AS adu_performance_score,
       coalesce(bldg_new_count, 0) AS bldg_new_count,
       coalesce(bldg_alter_repair_count, 0) AS bldg_alter_repair_count,
       coalesce(bldg_addition_count, 0) AS bldg_addition_count,
       coalesce(proj_count_2013, 0) AS proj_count_2013,
       coalesce(proj_count_2014, 0) AS proj_count_2014,
       coalesce(proj_count_2015, 0) AS proj_count_2015,
       coalesce(proj_count_2016, 0) AS proj_count_2016,
       coalesce(proj_count_2017, 0) AS proj_count_2017,
       coalesce(proj_count_2018, 0) AS proj_count_2018,
       coalesce(proj_count_2019, 0) AS proj_count_2019,
       coalesce(proj_count_2020, 0) AS proj_count_2020,
       coalesce(avg_numb_insp_2013, 0) AS avg_numb_insp_2013,
       coalesce(avg_numb_insp_2014, 0) AS avg_numb_insp_2014,
       coalesce(avg_numb_insp_2015, 0) AS avg_numb_insp_2015,
       coalesce(avg_numb_insp_2016, 0) AS avg_numb_insp_2016,
       coalesce(avg_numb_insp_2017, 0) AS avg_numb_insp_2017,
       coalesce(avg_numb_insp_2018, 0) AS avg_numb_insp_2018,
       coalesce(avg_numb_insp_2019, 0) AS avg_numb_insp_2019,
       coalesce(avg_numb_insp_2020, 0) AS avg_numb_insp_2020,
       coalesce(performance_2013, 0) AS performance_2013,
       coalesce(performance_2014, 0) AS performance_2014,
       coalesce(performance_2015, 0) AS performance_2015,
       coalesce(performance_2016, 0) AS performance_2016,
       coalesce(performance_2017, 0) AS performance_2017,
       coalesce(performance_2018, 0) AS performance_2018,
       coalesce(performance_2019, 0) AS performance_2019,
       coalesce(performance_2020, 0) AS performance_2020,
       coalesce(experience, 0) AS experience,
       coalesce(non_adu_proj_count, 0) AS non_adu_proj_count,
       coalesce(non_adu_avg_insp, 0) AS non_adu_avg_insp,
       coalesce(avg_construction_time, 0) AS avg_construction_time,
       coalesce(w_avg_time_per_insp, 0) AS w_avg_time_per_insp,
       coalesce(non_adu_avg_time_per_insp, 0) AS non_adu_avg_time_per_insp,
       coalesce(non_adu_avg_eval, 0) AS non_adu_avg_eval,
       coalesce(adu_proj_count, 0) AS adu_proj_count,
       coalesce(numb_revs, 0) AS numb_revs,
       coalesce(rate, 0) AS rate,
       coalesce(home_additions, 0) AS home_additions,
       coalesce(new_constructions, 0) AS new_constructions,
       coalesce(garage_constructions, 0) AS garage_constructions,
       coalesce(cost_under_5k, 0) AS cost_under_5k,
       coalesce(cost_5k_20k, 0) AS cost_5k_20k,
       coalesce(cost_20k_50k, 0) AS cost_20k_50k,
       coalesce(cost_50k_100k, 0) AS cost_50k_100k,
       coalesce(cost_250k_500k, 0) AS cost_250k_500k
FROM contractor_features_unfilled
