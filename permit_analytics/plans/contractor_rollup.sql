SELECT license_no,
       count(*) FILTER (WHERE is_adu) > 0 AS is_adu_builder,
       sum(date_diff('day', DATE '2017-01-01', issue_date) * norm_construction_time) FILTER (WHERE is_adu)
         / nullif(sum(date_diff('day', DATE '2017-01-01', issue_date)) FILTER (WHERE is_adu), 0) AS adu_performance_score,
       nullif(count(*) FILTER (WHERE permit_type = 'Bldg-New'), 0) AS bldg_new_count,
       nullif(count(*) FILTER (WHERE permit_type = 'Bldg-Alter/Repair'), 0) AS bldg_alter_repair_count,
       nullif(count(*) FILTER (WHERE permit_type = 'Bldg-Addition'), 0) AS bldg_addition_count,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2013), 0) AS proj_count_2013,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2014), 0) AS proj_count_2014,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2015), 0) AS proj_count_2015,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2016), 0) AS proj_count_2016,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2017), 0) AS proj_count_2017,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2018), 0) AS proj_count_2018,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2019), 0) AS proj_count_2019,
       nullif(count(*) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2020), 0) AS proj_count_2020,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2013) AS avg_numb_insp_2013,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2014) AS avg_numb_insp_2014,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2015) AS avg_numb_insp_2015,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2016) AS avg_numb_insp_2016,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2017) AS avg_numb_insp_2017,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2018) AS avg_numb_insp_2018,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2019) AS avg_numb_insp_2019,
       avg(insp_count) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2020) AS avg_numb_insp_2020,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2013) AS performance_2013,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2014) AS performance_2014,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2015) AS performance_2015,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2016) AS performance_2016,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2017) AS performance_2017,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2018) AS performance_2018,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2019) AS performance_2019,
       avg(norm_construction_time) FILTER (WHERE (CASE WHEN dayofyear(issue_date) > 1 AND year(issue_date) BETWEEN 2013 AND 2020 THEN year(issue_date) END) = 2020) AS performance_2020,
       CAST(date_diff('day', min(issue_date), DATE '2020-07-01') AS INTEGER) AS experience,
       nullif(count(*) FILTER (WHERE NOT is_adu), 0) AS non_adu_proj_count,
       avg(insp_count) FILTER (WHERE NOT is_adu) AS non_adu_avg_insp,
       avg(construction_time) FILTER (WHERE NOT is_adu) AS avg_construction_time,
       sum(date_diff('day', DATE '2013-01-01', issue_date) * norm_construction_time) FILTER (WHERE NOT is_adu)
         / nullif(sum(date_diff('day', DATE '2013-01-01', issue_date)) FILTER (WHERE NOT is_adu), 0) AS w_avg_time_per_insp,
       avg(norm_construction_time) FILTER (WHERE NOT is_adu) AS non_adu_avg_time_per_insp,
       avg(valuation) FILTER (WHERE NOT is_adu) AS non_adu_avg_eval,
       nullif(count(*) FILTER (WHERE is_adu), 0) AS adu_proj_count
FROM measured_permits
GROUP BY license_no
