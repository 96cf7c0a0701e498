"""Access to the input tables, one Parquet file or folder per table.

Every reader returns a lazy scan, so the columns and filters that a job uses
are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FARM_TABLES = (
    "farm_sites",
    "material_catalog",
    "material_requirements",
    "file_manifest",
    "price_quotes",
    "schedule_entries",
    "operation_lines",
)

ALL_TABLES = FARM_TABLES + (
    "crop_budget_lines",
    "budget_docs",
    "survey_records",
    "wage_records",
    "state_profiles",
    "labor_sheet",
    "poplar_yield",
    "budget_harvest_lines",
    "delivered_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy, cached-by-name access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def replaced(self, frames: dict[str, DataFrame]) -> Tables:
        """The same folder with some of its tables taken from elsewhere."""
        other = Tables(self.spark, self.data_dir)
        other._frames.update(frames)
        return other
