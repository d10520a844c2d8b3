"""The training and scoring cohorts of contractors, and registry details joined onto contractor rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.operators import features

REGISTRY_COLUMNS = (("business_name", "business_name"), ("business_type", "business_type"), ("city", "city"),
                    ("zip_code", "license_zip_code"), ("classifications", "classifications"),
                    ("issue_date", "license_issue_date"), ("expiration_date", "license_expiration_date"),
                    ("status", "license_status"))


def training_rows(features: DataFrame) -> DataFrame:
    """Contractors with at least one measured ADU permit: they carry a label."""
    return features.filter(F.col("adu_proj_count") >= 1)


def scoring_rows(features: DataFrame) -> DataFrame:
    """Contractors to rank: fewer than two measured ADU permits and at least two non-ADU ones."""
    return features.filter((F.col("adu_proj_count") < 2) & (F.col("non_adu_proj_count") >= 2))


def backtest_rows(measured: DataFrame, cutoff: date) -> DataFrame:
    """Contractors as they were known at ``cutoff``: those with a label by then, to train on, and those whose first ADU
    came later, to test on.

    Model inputs and experience come from permits finished before the cutoff. The label is the ADU performance score
    of the permits finished before it (training) or since (``is_test``).
    """
    known = features.zero_fill(features.contractor_rollup(measured.filter(F.col("status_date") < F.lit(cutoff))))
    later = features.adu_scores(measured.filter(F.col("status_date") >= F.lit(cutoff))).select(
        "license_no", F.coalesce("adu_performance_score", F.lit(0.0)).alias("later_score"))
    trains = (F.col("adu_proj_count") >= 1) & (F.col("non_adu_proj_count") >= 1)
    tests = (F.col("adu_proj_count") == 0) & (F.col("non_adu_proj_count") >= 2) & F.col("later_score").isNotNull()
    return known.join(later, "license_no", "left").filter(trains | tests).select(
        "license_no", tests.alias("is_test"), F.array(*[F.col(c).cast("double") for c in config.MODEL_FEATURES])
        .alias("features"), F.when(tests, F.col("later_score")).otherwise(F.col(config.LABEL)).alias("label"),
        "experience")


def enrich_licenses(df: DataFrame, licenses: DataFrame) -> DataFrame:
    """Left-join registry details by licence; a licence with k registry rows appears k times."""
    registry = licenses.select("license_no", *[F.col(src).alias(dst) for src, dst in REGISTRY_COLUMNS])
    return df.join(registry, "license_no", "left").select(*df.columns, *[dst for _, dst in REGISTRY_COLUMNS])
