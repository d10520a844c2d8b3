"""The shared chain of stages from raw permits to contractor features."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from permit_analytics.operators import directory, features, inspections, performance, permits
from permit_analytics.session import new_run_folder
from permit_analytics.sources.sinks import write_table
from permit_analytics.sources.tables import Tables


class Stages:
    """Lazily planned stages over the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, tables: Tables | None = None):
        self.spark = spark
        self.tables = tables or Tables(spark, data_dir)

    @cached_property
    def tagged(self) -> DataFrame:
        return permits.tag_permits(self.tables.permits, self.tables.full_descriptions)

    @cached_property
    def visits(self) -> DataFrame:
        return inspections.union_inspections(self.tables.inspections, self.tables.inspection_requests)

    @cached_property
    def inspected(self) -> DataFrame:
        return inspections.inspection_features(self.tagged, self.visits)

    @cached_property
    def performance(self) -> DataFrame:
        return performance.permit_performance(self.inspected)

    @cached_property
    def measured(self) -> DataFrame:
        return performance.measured_permits(self.performance)

    def store_measured(self) -> DataFrame:
        """Write the measured permits under the shared checkpoint folder; later stages read the stored rows.

        Jobs with more than one output built from measured permits call this first, so the scans, tagging and
        inspection joins behind them run once.
        """
        stored = write_table(self.measured, new_run_folder(self.spark, "measured_permits"))
        self.__dict__["measured"] = stored
        for later in ("features_unfilled", "features"):
            self.__dict__.pop(later, None)
        return stored

    @staticmethod
    def measured_from(tagged: DataFrame, visits: DataFrame) -> DataFrame:
        """Measured permits of already tagged permits and their visits."""
        inspected = inspections.inspection_features(tagged, visits)
        return performance.measured_permits(performance.permit_performance(inspected))

    @cached_property
    def directory(self) -> DataFrame:
        return directory.directory_features(self.tables.profiles)

    @cached_property
    def features_unfilled(self) -> DataFrame:
        return features.contractor_features_unfilled(self.measured, self.directory)

    @cached_property
    def features(self) -> DataFrame:
        return features.zero_fill(self.features_unfilled)
