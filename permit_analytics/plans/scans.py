"""Scans of the public feeds and registries with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permit_analytics.sources.tables import PERMIT_CORE_COLUMNS, Tables


def scan_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The permit feed's core columns, every row and value as stored, each in its declared type."""
    return Tables(spark, data_dir).permits.select(*PERMIT_CORE_COLUMNS)


def scan_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public inspection feed as stored: dates stay text, because their spellings are parsed downstream."""
    return Tables(spark, data_dir).inspections


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence registry keyed by licence number; repeated licence numbers stay."""
    return Tables(spark, data_dir).licenses


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory listing records, with or without a leading row index."""
    return Tables(spark, data_dir).listings
