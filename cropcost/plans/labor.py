"""Wage, state and fuel jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcost.config import dataset_tag, output_path
from cropcost.functions.units import unit_dimension
from cropcost.operators import budget_docs, geography, labor
from cropcost.sources import ingest
from cropcost.sources.tables import Tables


def wage_price_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the 2009 wage prices with prices derived from county wages and
    write the refreshed price table."""
    t = Tables(spark, data_dir)
    refreshed = labor.refresh_wage_prices(labor.quote_price_rows(t.price_quotes), t.wage_records)
    target = out_dir or output_path(spark, "refreshed_prices", dataset_tag(data_dir))
    refreshed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def wage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line fit of hourly wage on year per state and labor type."""
    return labor.wage_trend(Tables(spark, data_dir).wage_records)


def trend_projection(spark: SparkSession, data_dir: str, first_year: int = 2005, last_year: int = 2030) -> DataFrame:
    """Wage trends projected over years for every state, pooled where a state has no fit."""
    t = Tables(spark, data_dir)
    states = t.state_profiles.select(geography.padded_state_fips(F.col("state_fips")).alias("state_fips"))
    return labor.trend_projection(t.wage_records, states, first_year, last_year)


def state_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """State name, two-digit FIPS code and postal abbreviation."""
    return geography.state_dimension(Tables(spark, data_dir).state_profiles)


def fuel_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """State fuel prices per year with the last known value carried forward."""
    return geography.fuel_price_series(Tables(spark, data_dir).state_profiles)


def labor_sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine and other labor hours per state and crop, from the sheet as delivered."""
    return labor.labor_sheet_clean(Tables(spark, data_dir).labor_sheet)


def labor_hours_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default budgets of the document store with the sheet's labor hours added as occupation-coded lines."""
    t = Tables(spark, data_dir)
    amounts, _ = budget_docs.crop_amount_rows(budget_docs.current_documents(t.budget_docs), t.state_profiles)
    return budget_docs.labor_hours_append(
        amounts.where(F.col("budget") == "default"), labor.labor_sheet_clean(t.labor_sheet), t.state_profiles
    )


def irrigation_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short-rotation tree yields with their irrigation depth in feet."""
    units = unit_dimension(spark.createDataFrame([("cm",), ("[ft_i]",)], "unit string"))
    return geography.irrigation_depth(Tables(spark, data_dir).poplar_yield, units)


def irrigation_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, the price of yield at which irrigating short-rotation trees pays."""
    t = Tables(spark, data_dir)
    return geography.irrigation_payback(t.poplar_yield, ingest.regional_price_import(t.price_quotes), t.state_profiles)
