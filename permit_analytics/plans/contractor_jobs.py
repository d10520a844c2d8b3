"""Jobs over directory profiles and the per-contractor feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permit_analytics.operators import cohorts, directory, features
from permit_analytics.operators.ranking import global_rank
from permit_analytics.plans.stages import Stages
from permit_analytics.session import new_run_folder
from permit_analytics.sources.sinks import write_table
from permit_analytics.sources.tables import CsvFiles, Tables


def dedupe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directory profile per licence, the first in shard then row order."""
    return directory.dedupe_profiles(Tables(spark, data_dir).profiles)


def parse_project_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory's project-count texts of every profile row as integers."""
    return directory.parse_project_counts(Tables(spark, data_dir).profiles)


def directory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, rating and selected project counts per licence."""
    return Stages(spark, data_dir).directory


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose directory profiles disagree across shards."""
    return directory.profile_conflicts(Tables(spark, data_dir).profiles)


def distinct_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence with a measured permit, flagged if it built a measured ADU."""
    return features.distinct_licenses(Stages(spark, data_dir).measured)


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contractor and feature year: measured permits, inspections and speed."""
    return features.yearly_activity(Stages(spark, data_dir).measured)


def fastest_adu_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractors with measured ADU permits ranked by recency-weighted days per inspection, fastest first."""
    scores = features.adu_scores(Stages(spark, data_dir).measured)
    score = F.col("adu_performance_score")
    return global_rank(scores, [score.isNull(), F.coalesce(score, F.lit(0.0)), F.col("license_no")]).withColumn(
        "rank", F.col("rank").cast("int"))


def write_builder_permits(stages: Stages) -> DataFrame:
    """Store each ADU builder's unfilled features beside its measured ADU permits; returns the stored table."""
    rows = features.adu_builder_permits(stages.measured, stages.features_unfilled)
    return write_table(rows, new_run_folder(stages.spark, "adu_builder_permits"))


def contractor_features(spark: SparkSession, data_dir: str, tables: Tables | None = None) -> DataFrame:
    """One feature row and ADU label per contractor licence; the builder-permit export is written first."""
    stages = Stages(spark, data_dir, tables)
    stages.store_measured()
    write_builder_permits(stages)
    return stages.features


def features_from_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The contractor features straight from CSV files as downloaded from the city and scraped from the web."""
    return contractor_features(spark, folder, CsvFiles(spark, folder))


def adu_builder_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured ADU permit of each ADU builder beside that builder's unfilled features."""
    stages = Stages(spark, data_dir)
    stages.store_measured()
    return features.adu_builder_permits(stages.measured, stages.features_unfilled)


def store_training_cohort(stages: Stages) -> DataFrame:
    """Write the training cohort with registry details and read it back, so training starts from stored rows."""
    rows = cohorts.enrich_licenses(cohorts.training_rows(stages.features), stages.tables.licenses)
    return write_table(rows, new_run_folder(stages.spark, "training_cohort"))


def training_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractors with a measured ADU permit and their registry details, as stored for training."""
    return store_training_cohort(Stages(spark, data_dir))


def scoring_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractors to rank: fewer than two measured ADU permits and at least two non-ADU ones."""
    return cohorts.scoring_rows(Stages(spark, data_dir).features)
