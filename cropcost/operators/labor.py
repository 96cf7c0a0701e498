"""Farm labor: hourly prices from county wages, wage trends and projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcost.functions.text import first_segment

# Occupation codes priced from county hourly pay, and their pay multipliers
# (1.3 covers employer costs on top of pay for equipment operators and
# supervisors).
WAGE_RATES = (("oes452091", 1.3), ("oes452092", 1.0), ("oes533032", 1.3))
WAGE_UNIT = "hr"
WAGE_YEAR = 2009
WAGE_AUTHORITY = "unk"


def wage_prices(wages: DataFrame, rates=WAGE_RATES, year: int = WAGE_YEAR) -> DataFrame:
    """Hourly prices per county and occupation, duplicates removed. One scan
    of the wage table; each row fans out to one row per occupation."""
    items = F.array(
        *[F.struct(F.lit(code).alias("material"), (F.col("avg_hourly_pay") * F.lit(rate)).alias("price")) for code, rate in rates]
    )
    return wages.select(F.col("county").alias("location"), F.inline(items)).select(
        "material", "location", F.lit(year).alias("year"), "price",
        F.lit(WAGE_UNIT).alias("unit"), F.lit(WAGE_AUTHORITY).alias("authority"),
    ).distinct()


def refresh_wage_prices(prices: DataFrame, wages: DataFrame, rates=WAGE_RATES, year: int = WAGE_YEAR) -> DataFrame:
    """Replace the wage-derived prices of ``year`` with fresh ones.

    ``prices``: material, location, year, price, unit, authority. Rows of the
    wage codes in ``year`` are dropped (rows with a null year stay), then the
    fresh wage prices are appended, so the refresh is idempotent.
    """
    codes = [c for c, _ in rates]
    stale = F.coalesce(F.col("material").isin(*codes) & (F.col("year") == year), F.lit(False))
    return prices.where(~stale).unionByName(wage_prices(wages, rates, year))


def quote_price_rows(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "material", "location", F.col("year").cast("int").alias("year"), "price", "unit",
        F.substring_index(F.col("source_file"), "/", 1).alias("authority"),
    )


def _line(y: Column, x: Column) -> list[Column]:
    slope = F.regr_slope(y, x)
    flat = F.var_pop(x) == 0
    return [
        F.when(flat, F.lit(0.0)).otherwise(slope).alias("m"),
        F.when(flat, F.avg(y)).otherwise(F.regr_intercept(y, x)).alias("b"),
        F.count(F.lit(1)).alias("n"),
    ]


def linear_trend(df: DataFrame, keys, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group of ``keys``: m, b, n.
    With a single x value the line is flat through the mean."""
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pts.groupBy(*keys).agg(*_line(F.col(y).cast("double"), F.col(x).cast("double")))


def wage_points(wages: DataFrame) -> DataFrame:
    return wages.where(F.col("avg_hourly_pay").isNotNull()).select(
        F.substring("area_fips", 1, 2).alias("state_fips"),
        F.col("industry_code").alias("labor_type"),
        F.col("year").cast("double").alias("x"),
        F.col("avg_hourly_pay").cast("double").alias("y"),
    )


def wage_trend(wages: DataFrame) -> DataFrame:
    """Least-squares line of hourly wage on year per state and labor type."""
    return wage_points(wages).groupBy("state_fips", "labor_type").agg(*_line(F.col("y"), F.col("x")))


def trend_projection(wages: DataFrame, states: DataFrame, first_year: int = 2005, last_year: int = 2030) -> DataFrame:
    """Wage trends evaluated for every state, labor type and year; states
    without a fit of their own use the fit pooled over all states. A labor
    type without any known pay has null values.

    ``states``: one column state_fips. The state list is the fixed state
    dimension (one row per state), so it is broadcast; the pooled fits are
    one row per labor type.
    """
    points = wage_points(wages)
    own = points.groupBy("state_fips", "labor_type").agg(*_line(F.col("y"), F.col("x")))
    pooled = points.groupBy("labor_type").agg(*_line(F.col("y"), F.col("x"))).select(
        "labor_type", F.col("m").alias("pm"), F.col("b").alias("pb")
    )
    # Every state gets every labor type: a product of two dimension-sized
    # tables (states x labor types), not of data rows.
    types = wages.select(F.col("industry_code").alias("labor_type")).distinct().join(pooled, "labor_type", "left")
    grid = types.crossJoin(F.broadcast(states.select("state_fips").distinct()))
    fitted = grid.join(own.select("state_fips", "labor_type", "m", "b"), ["state_fips", "labor_type"], "left")
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    has_own = F.col("m").isNotNull() & F.col("b").isNotNull()
    return fitted.select(
        "state_fips", "labor_type", F.explode(years).alias("year"),
        F.when(has_own, F.col("m")).otherwise(F.col("pm")).alias("_m"),
        F.when(has_own, F.col("b")).otherwise(F.col("pb")).alias("_b"),
        (~has_own).alias("pooled"),
    ).select(
        "state_fips", "labor_type", F.col("year").cast("int"),
        (F.col("_m") * F.col("year") + F.col("_b")).alias("value"), "pooled",
    )


def labor_sheet_clean(sheet: DataFrame) -> DataFrame:
    """Labor-hours sheet to (state, crop, machine_h, other_h).

    ``sheet`` is positional text: state, crop, info, machine hours, other
    hours, ... The header line and rows with a blank state or blank third
    column are dropped; rows with blank hours stay, with null hours.
    """
    c = sheet.columns
    state, crop, info = F.col(c[0]), F.col(c[1]), F.col(c[2])
    def blank(col: Column) -> Column:
        return col.isNull() | (F.trim(col) == "")

    header = F.lower(F.trim(state)) == "state"
    kept = sheet.where(~blank(state) & ~blank(info) & ~F.coalesce(header, F.lit(False)))
    return kept.select(
        F.trim(state).alias("state"),
        F.trim(crop).alias("crop"),
        F.trim(F.col(c[3])).try_cast("double").alias("machine_h"),
        F.trim(F.col(c[4])).try_cast("double").alias("other_h"),
    )
