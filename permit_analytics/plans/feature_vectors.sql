SELECT DISTINCT license_no, [CAST(bldg_new_count AS DOUBLE), CAST(bldg_alter_repair_count AS DOUBLE), CAST(bldg_addition_count AS DOUBLE), CAST(avg_construction_time AS DOUBLE), CAST(proj_count_2020 AS DOUBLE), CAST(proj_count_2019 AS DOUBLE), CAST(proj_count_2018 AS DOUBLE), CAST(proj_count_2017 AS DOUBLE), CAST(proj_count_2016 AS DOUBLE), CAST(proj_count_2015 AS DOUBLE), CAST(avg_numb_insp_2020 AS DOUBLE), CAST(avg_numb_insp_2019 AS DOUBLE), CAST(avg_numb_insp_2018 AS DOUBLE), CAST(avg_numb_insp_2017 AS DOUBLE), CAST(avg_numb_insp_2016 AS DOUBLE), CAST(avg_numb_insp_2015 AS DOUBLE), CAST(avg_numb_insp_2014 AS DOUBLE), CAST(avg_numb_insp_2013 AS DOUBLE), CAST(proj_count_2014 AS DOUBLE), CAST(proj_count_2013 AS DOUBLE), CAST(experience AS DOUBLE), CAST(non_adu_proj_count AS DOUBLE), CAST(non_adu_avg_insp AS DOUBLE), CAST(w_avg_time_per_insp AS DOUBLE)] AS features,
       adu_performance_score AS label
FROM training_cohort
