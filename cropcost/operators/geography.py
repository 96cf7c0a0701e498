"""Places: FIPS codes, the state dimension, fuel prices and state limits."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalized_fips(location: Column) -> Column:
    """Trimmed code; a 4-digit county code gains its lost leading zero, a
    1-digit state code too."""
    t = F.trim(location)
    return (
        F.when(t.rlike(r"^[0-9]{4}$"), F.lpad(t, 5, "0"))
        .when(t.rlike(r"^[0-9]$"), F.lpad(t, 2, "0"))
        .otherwise(t)
    )


def state_of_fips(fips: Column) -> Column:
    return F.when(fips.rlike(r"^([0-9]{2}|[0-9]{5})$"), F.substring(fips, 1, 2))


def padded_state_fips(code: Column) -> Column:
    t = F.trim(code)
    return F.when(F.length(t) >= 2, t).otherwise(F.lpad(t, 2, "0"))


def state_dimension(profiles: DataFrame) -> DataFrame:
    """State name (trimmed), two-digit FIPS code and postal abbreviation."""
    return profiles.select(
        F.trim("state").alias("name"),
        padded_state_fips(F.col("state_fips")).alias("fips"),
        F.col("state_abbr").alias("abbr"),
    )


def county_districts(survey: DataFrame) -> DataFrame:
    """Agricultural district code of each surveyed county (smallest when several)."""
    return (
        survey.where(F.col("agg_level_desc") == "COUNTY")
        .groupBy(F.concat("state_fips_code", "county_code").alias("fips"))
        .agg(F.min(F.concat("state_fips_code", F.lit("ag"), "asd_code")).alias("adc"))
    )


def geography_enrich(farm_sites: DataFrame, profiles: DataFrame, survey: DataFrame) -> DataFrame:
    """Normalized farm codes with district, state code, sales tax and limits.

    The state table is one row per state, so it is broadcast; the county
    district lookup is one row per county.
    """
    states = profiles.select(
        padded_state_fips(F.col("state_fips")).alias("state_fips"),
        F.struct("state_abbr", "sales_tax", "length", "width", "gvw").alias("s"),
    ).groupBy("state_fips").agg(F.min("s").alias("s"))
    fips = normalized_fips(F.col("location"))
    farms = farm_sites.select("farm_id", fips.alias("fips")).withColumn("state_fips", state_of_fips(F.col("fips")))
    out = farms.join(F.broadcast(states), "state_fips", "left").join(
        county_districts(survey), "fips", "left"
    )
    return out.select(
        "farm_id",
        "fips",
        "state_fips",
        F.col("s.state_abbr").alias("state_abbr"),
        F.when(F.col("fips").rlike(r"^[0-9]{5}$"), F.col("adc")).alias("adc"),
        F.col("s.sales_tax").cast("double").alias("sales_tax"),
        F.col("s.length").cast("double").alias("length"),
        F.col("s.width").cast("double").alias("width"),
        F.col("s.gvw").cast("double").alias("gvw"),
    )


_FUEL_COLUMN = re.compile(r"^y([0-9]{4})_(onroad|excise|offroad)$")


def fuel_price_series(profiles: DataFrame) -> DataFrame:
    """One row per state and year from the wide y<year>_<measure> columns; a
    missing value carries the state's latest earlier value forward."""
    years = sorted({int(m.group(1)) for c in profiles.columns if (m := _FUEL_COLUMN.match(c))})

    def measure(y: int, kind: str) -> Column:
        name = f"y{y}_{kind}"
        return F.col(name).cast("double") if name in profiles.columns else F.lit(None).cast("double")

    long = profiles.select(
        F.col("state").alias("_state"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(y).alias("year"),
                        measure(y, "onroad").alias("onroad"),
                        measure(y, "excise").alias("excise"),
                        measure(y, "offroad").alias("offroad"),
                    )
                    for y in years
                ]
            )
        ),
    )
    w = Window.partitionBy("_state").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return long.select(
        F.trim("_state").alias("state"),
        "year",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in ("onroad", "excise", "offroad")],
    )


def irrigation_depth(series: DataFrame, dim: DataFrame, column: str = "irrigation",
                     from_unit: str = "cm", to_unit: str = "[ft_i]") -> DataFrame:
    """Restate an irrigation depth column from centimetres to feet (or any
    pair of conformant units) through the unit dimension ``dim``."""
    from cropcost.functions.units import with_conversion

    j = series.withColumn("_from", F.lit(from_unit)).withColumn("_to", F.lit(to_unit))
    j = with_conversion(j, dim, "_from", "_to", prefix="depth")
    return j.withColumn(column, F.col(column) * F.col("depth_ratio")).drop(
        "_from", "_to", "depth_ratio", "depth_status"
    )


CM_PER_INCH, FEET_PER_CM = 2.54, 0.0328084


def irrigation_payback(series: DataFrame, prices: DataFrame, profiles: DataFrame,
                       material: str = "Irrigation water", unit: str = "[acr_in_us]") -> DataFrame:
    """Price per unit of yield at which irrigating trees pays for its water, per county.

    ``series``: fips, irrigated_yield, nonirrigated_yield, irrigation (cm);
    ``prices``: regional quotes, of which those for water per acre-inch count.
    """
    yields = ("irrigated_yield", "nonirrigated_yield", "irrigation")
    counties = series.groupBy(normalized_fips(F.col("fips")).alias("fips")).agg(*[F.avg(c).alias(c) for c in yields])
    water = prices.where((F.col("material") == material) & (F.col("unit") == unit)).groupBy(
        F.col("location").alias("abbr")
    ).agg(F.avg("price").alias("water_price"))
    states = state_dimension(profiles).groupBy(F.col("fips").alias("state_fips")).agg(F.min("abbr").alias("abbr"))
    priced = counties.withColumn("state_fips", state_of_fips(F.col("fips"))).join(states.join(water, "abbr"), "state_fips", "left")
    extra = F.col("irrigated_yield") - F.col("nonirrigated_yield")
    cost = F.col("irrigation") / CM_PER_INCH * F.col("water_price")
    return priced.select(
        "fips", (F.col("irrigation") * FEET_PER_CM).alias("irrigation_ft"), extra.alias("extra_yield"), "water_price",
        cost.alias("water_cost"), F.when(extra > 0, cost / extra).alias("break_even_price"),
    )
