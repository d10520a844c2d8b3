"""Jobs over permits and inspection visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permit_analytics.operators import audit, inspections, pace, performance, permits, reports
from permit_analytics.plans.stages import Stages
from permit_analytics.session import new_run_folder
from permit_analytics.sources.sinks import write_table
from permit_analytics.sources.tables import Tables


def adu_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits whose short description suggests an ADU, so their full pages get fetched."""
    return permits.adu_candidates(Tables(spark, data_dir).permits)


def permit_code_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and URL parts of each permit id, with the ADU code rule."""
    return permits.permit_code_parts(Tables(spark, data_dir).permits)


def tag_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished dwelling building permits of licensed contractors, each marked ADU or not."""
    return Stages(spark, data_dir).tagged


def union_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both inspection feeds as one table of visits."""
    return Stages(spark, data_dir).visits


def inspection_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where construction stalls: the days between consecutive inspection visits of each permit."""
    return inspections.inspection_cadence(Stages(spark, data_dir).visits)


def first_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each permit's earliest inspection visit of any result."""
    return inspections.first_inspection(Stages(spark, data_dir).visits)


def approved_inspection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved visits per permit id across both feeds."""
    return inspections.approved_inspection_count(Stages(spark, data_dir).visits)


def inspection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged permits with their first inspection date and approved-visit count."""
    return Stages(spark, data_dir).inspected


def permit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspected permits with plausible durations, measured in days and days per approval."""
    return Stages(spark, data_dir).performance


def measured_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The permits every contractor feature is computed from."""
    return Stages(spark, data_dir).measured


def freshness_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency weights of measured permits relative to the latest of their group."""
    return performance.freshness_weights(Stages(spark, data_dir).measured)


def double_counted_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits whose visits appear in both feeds and are counted twice."""
    return inspections.double_counted_inspections(Stages(spark, data_dir).visits)


def inspection_outcomes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and approvals per inspection type and feed."""
    return inspections.inspection_outcomes_by_type(Stages(spark, data_dir).visits)


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored sources already cover each ADU candidate."""
    t = Tables(spark, data_dir)
    return reports.candidate_coverage(t.permits, t.full_descriptions, t.inspection_requests, t.inspections,
                                      t.crawl_pages)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage from raw permits to measured ADU permits."""
    stages = Stages(spark, data_dir)
    return reports.filter_funnel(stages.tables.permits, stages.inspected)


def yearly_adu_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured ADU and non-ADU permits per calendar issue year."""
    return reports.yearly_adu_trend(Stages(spark, data_dir).measured)


def adu_permits_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured ADU permits per zip code with their builders and speed."""
    stages = Stages(spark, data_dir)
    return reports.adu_permits_by_zip(stages.measured, stages.tables.permits)


def approx_norm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of days per inspection by permit type and ADU flag."""
    return reports.approx_norm_quantiles(Stages(spark, data_dir).measured)


def approx_active_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct contractors pulling permits per calendar year."""
    return reports.approx_active_contractors(Tables(spark, data_dir).permits)


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contractor, how long projects take when unfinished ones count too."""
    stages = Stages(spark, data_dir)
    return pace.completion_rates(pace.project_days(stages.tables.permits, stages.visits))


def adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractors' speed without what the kind of project and its year explain."""
    return pace.adjusted_speed(Stages(spark, data_dir).store_measured())


def audit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each input the jobs would misread or lose; copies of them are written to a run folder."""
    t, folder = Tables(spark, data_dir), new_run_folder(spark, "audit_feeds")
    found = audit.find_problems(t.permits, inspections.public_visits(t.inspections),
                                inspections.scraped_visits(t.inspection_requests), t.full_descriptions, t.profiles,
                                t.licenses)
    return reduce(DataFrame.unionByName, [
        audit.count_problems(t.table(name), write_table(rows.where(F.size("problems") > 0), f"{folder}/{name}"), name)
        for name, rows in found.items()])
