"""Agricultural survey extracts: prices received, yields, harvest and coverage.

The raw extract is twenty text columns, with each extract's header line
loaded as a data row. Values are text as published: thousands commas,
padding, suppression codes such as '(D)' or '(Z)', or null. Everything here
is filters, projections and grouped aggregates, so a scan, a partial
aggregate and one exchange per grouping make up each plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcost.functions.text import (
    commodity_label,
    is_readable,
    label_ancestors,
    readable_decimal,
    readable_double,
)

ALL_PRACTICES = "ALL PRODUCTION PRACTICES"
IRRIGATED = ("IRRIGATED", "IRRIGATED, ENTIRE CROP")
PARTLY_IRRIGATED = ("IRRIGATED, PART OF CROP",)
NOT_IRRIGATED = ("NON-IRRIGATED", "IRRIGATED, NONE OF CROP")

# Withheld values: any value holding one of these characters is dropped
# before prices are read, as are nulls.
SUPPRESSION_CHARACTERS = r"[DNAS|]"


def _label() -> Column:
    return commodity_label(F.col("commodity_desc"), F.col("class_desc"), F.col("util_practice_desc"))


# ---------------------------------------------------------------- prices

def commodity_prices(raw: DataFrame) -> DataFrame:
    """State annual prices received, labelled and parsed to cents.

    Output: location (state FIPS), year (text), commodity label, price
    decimal(10,2) rounded half up, unit. Repeated rows are kept.
    """
    value = F.col("value")
    kept = raw.where(
        (F.col("statisticcat_desc") == "PRICE RECEIVED")
        & (F.col("domain_desc") == "TOTAL")
        & (F.col("prodn_practice_desc") == ALL_PRACTICES)
        & (F.col("freq_desc") == "ANNUAL")
        & (F.col("agg_level_desc") == "STATE")
        & value.isNotNull()
        & ~value.rlike(SUPPRESSION_CHARACTERS)
        & is_readable(value)
    )
    return kept.select(
        F.col("state_fips_code").alias("location"),
        F.col("year").cast("string").alias("year"),
        _label().alias("commodity"),
        readable_decimal(value, 2).alias("price"),
        F.col("unit_desc").alias("unit"),
    )


def _round_mean(total: Column, count: Column) -> Column:
    """Mean of two-decimal prices in exact decimal arithmetic, rounded half up."""
    return F.round(total.cast("decimal(20,2)") / count.cast("decimal(20,0)"), 2).cast("decimal(10,2)")


def price_averages(prices: DataFrame) -> DataFrame:
    """Unweighted mean over years of the two-decimal prices, per state,
    commodity and unit, rounded half up to cents. Nulls group as values."""
    return prices.groupBy("location", "commodity", "unit").agg(
        _round_mean(F.sum("price"), F.count("price")).alias("price")
    ).select("location", "commodity", "price", "unit")


def price_partials(prices: DataFrame) -> DataFrame:
    """Mergeable partial sums for the average price (sum in cents, count)."""
    return prices.groupBy("location", "commodity", "unit").agg(
        F.sum("price").cast("decimal(30,2)").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def averages_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("location", "commodity", "unit").agg(
        _round_mean(F.sum("price_sum"), F.sum("price_count")).alias("price")
    ).select("location", "commodity", "price", "unit")


# ---------------------------------------------------------------- profiling

def quality_report(raw: DataFrame) -> DataFrame:
    """Rows, readable values and each suppression code per commodity,
    statistic, level and year; header lines are left out."""
    value = F.col("value")
    code = F.trim(value)
    readable = is_readable(value)
    missing = value.isNull() | (value == "")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    codes = {"d": "(D)", "na": "(NA)", "s": "(S)", "z": "(Z)", "x": "(X)"}
    is_code = F.coalesce(code.isin(*codes.values()), F.lit(False))
    return (
        raw.where(F.col("year").isNull() | (F.col("year") != "year"))
        .groupBy("commodity_desc", "statisticcat_desc", "agg_level_desc", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            n(readable).alias("readable"),
            *[n(~readable & (code == c)).alias(k) for k, c in codes.items()],
            n(~readable & ~is_code & missing).alias("missing"),
            n(~readable & ~is_code & ~missing).alias("other"),
        )
    )


def county_reach(raw: DataFrame) -> DataFrame:
    """Readable county rows and distinct reporting counties per commodity,
    statistic and year. The distinct count is exact: Spark plans it as a
    two-phase aggregate on (group, county), so no group is gathered whole."""
    rows = raw.where((F.col("agg_level_desc") == "COUNTY") & is_readable(F.col("value")))
    county = F.concat(F.col("state_fips_code"), F.col("county_code"))
    return rows.groupBy("commodity_desc", "statisticcat_desc", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(county).alias("counties"),
    )


# ---------------------------------------------------------------- summaries

def annual_base(raw: DataFrame) -> DataFrame:
    """Annual totals for the year with a readable value, labelled."""
    return raw.where(
        (F.col("domain_desc") == "TOTAL")
        & (F.col("freq_desc") == "ANNUAL")
        & (F.col("reference_period_desc") == "YEAR")
        & is_readable(F.col("value"))
    ).select(
        _label().alias("commodity"),
        "statisticcat_desc",
        "agg_level_desc",
        "prodn_practice_desc",
        "state_fips_code",
        "county_code",
        "asd_code",
        "unit_desc",
        F.col("year").try_cast("int").alias("year"),
        readable_double(F.col("value")).alias("v"),
    )


CUBE_KEYS = (
    "commodity",
    "statisticcat_desc",
    "agg_level_desc",
    "prodn_practice_desc",
    "state_fips_code",
    "county_code",
    "asd_code",
    "unit_desc",
    "year",
)


def annual_cube(raw: DataFrame) -> DataFrame:
    """Sum and count of readable annual values per label, statistic, level,
    practice, place, unit and year.

    Means at any coarser grain are sums of ``s`` over sums of ``n``, so the
    yield, harvest and fallback tables all read this one reduced table; its
    size is bounded by the survey's dimensions, not by its row count.
    """
    return annual_base(raw).groupBy(*CUBE_KEYS).agg(F.sum("v").alias("s"), F.count("v").alias("n"))


def _cube_mean(cond: Column | None = None) -> Column:
    if cond is None:
        return F.try_divide(F.sum("s"), F.sum("n"))
    return F.try_divide(F.sum(F.when(cond, F.col("s"))), F.sum(F.when(cond, F.col("n"))))


def harvest_summary(cube: DataFrame) -> DataFrame:
    """Irrigated acres, total acres and production per commodity, location
    and year, at state and county level."""
    level = F.col("agg_level_desc")
    located = cube.where(level.isin("STATE", "COUNTY")).withColumn(
        "location",
        F.when(level == "STATE", F.col("state_fips_code")).otherwise(
            F.concat(F.col("state_fips_code"), F.col("county_code"))
        ),
    )
    stat, practice = F.col("statisticcat_desc"), F.col("prodn_practice_desc")
    area = stat == "AREA HARVESTED"
    production = (stat == "PRODUCTION") & (practice == ALL_PRACTICES) & (F.col("unit_desc") != "$")
    # Per unit first, so that production is averaged within the smallest unit.
    per_unit = located.where(area | production).groupBy("commodity", "location", "year", "unit_desc").agg(
        F.sum(F.when(area & (practice == "IRRIGATED"), F.col("s"))).alias("irr_s"),
        F.sum(F.when(area & (practice == "IRRIGATED"), F.col("n"))).alias("irr_n"),
        F.sum(F.when(area & (practice == ALL_PRACTICES), F.col("s"))).alias("tot_s"),
        F.sum(F.when(area & (practice == ALL_PRACTICES), F.col("n"))).alias("tot_n"),
        _cube_mean(production).alias("prod_mean"),
        F.sum(F.when(production, F.col("n"))).alias("prod_n"),
    )
    has_prod = F.coalesce(F.col("prod_n"), F.lit(0)) > 0
    out = per_unit.groupBy("commodity", "location", "year").agg(
        F.try_divide(F.sum("irr_s"), F.sum("irr_n")).alias("irrigated_acres"),
        F.try_divide(F.sum("tot_s"), F.sum("tot_n")).alias("total_acres"),
        F.min_by(F.col("prod_mean"), F.when(has_prod, F.col("unit_desc"))).alias("total_production"),
        F.min(F.when(has_prod, F.col("unit_desc"))).alias("unit"),
    )
    out = out.where(
        F.col("irrigated_acres").isNotNull()
        | F.col("total_acres").isNotNull()
        | F.col("total_production").isNotNull()
    )
    return out.select(
        "commodity",
        "location",
        "year",
        F.col("total_acres").isNotNull().alias("reported"),
        "irrigated_acres",
        "total_acres",
        "total_production",
        "unit",
    )


def _practice_means(practice: Column) -> list[Column]:
    return [
        _cube_mean(practice.isin(*IRRIGATED)).alias("irrigated"),
        _cube_mean(practice.isin(*PARTLY_IRRIGATED)).alias("partial"),
        _cube_mean(practice.isin(*NOT_IRRIGATED)).alias("none"),
        _cube_mean(practice == ALL_PRACTICES).alias("unspecified"),
    ]


_PRACTICES = IRRIGATED + PARTLY_IRRIGATED + NOT_IRRIGATED + (ALL_PRACTICES,)


def yield_by_irrigation(cube: DataFrame) -> DataFrame:
    """State yields with one column per irrigation practice."""
    rows = cube.where(
        (F.col("statisticcat_desc") == "YIELD")
        & (F.col("agg_level_desc") == "STATE")
        & F.col("prodn_practice_desc").isin(*_PRACTICES)
    )
    return rows.groupBy(
        "commodity", F.col("state_fips_code").alias("location"), "year", F.col("unit_desc").alias("unit")
    ).agg(*_practice_means(F.col("prodn_practice_desc")))


def county_yield_fallback(cube: DataFrame) -> DataFrame:
    """A yield per surveyed county and commodity: the county's own mean, else
    its agricultural district's, else its state's; state practice yields beside."""
    level, practice = F.col("agg_level_desc"), F.col("prodn_practice_desc")
    fips = F.concat(F.col("state_fips_code"), F.col("county_code"))
    adc = F.concat(F.col("state_fips_code"), F.lit("ag"), F.col("asd_code"))
    counties = (
        cube.where(level == "COUNTY")
        .groupBy("commodity", fips.alias("fips"))
        .agg(F.min("state_fips_code").alias("state"), F.min(adc).alias("adc"))
    )
    yields = cube.where((F.col("statisticcat_desc") == "YIELD") & practice.isin(*_PRACTICES))
    all_p = practice == ALL_PRACTICES
    county_y = (
        yields.where((level == "COUNTY") & all_p)
        .groupBy("commodity", F.col("unit_desc").alias("unit"), fips.alias("fips"))
        .agg(_cube_mean().alias("county_yield"))
    )
    district_y = (
        yields.where((level == "AGRICULTURAL DISTRICT") & all_p)
        .groupBy("commodity", F.col("unit_desc").alias("unit"), adc.alias("adc"))
        .agg(_cube_mean().alias("ad_yield"))
    )
    state_y = (
        yields.where(level == "STATE")
        .groupBy("commodity", F.col("unit_desc").alias("unit"), F.col("state_fips_code").alias("state"))
        .agg(
            _cube_mean(all_p).alias("st_yield"),
            _cube_mean(practice.isin(*IRRIGATED)).alias("st_irrigated"),
            _cube_mean(practice.isin(*PARTLY_IRRIGATED)).alias("st_partial"),
            _cube_mean(practice.isin(*NOT_IRRIGATED)).alias("st_none"),
        )
    )
    # Every (county, unit) that can hold a yield at some level.
    candidates = (
        county_y.select("commodity", "unit", "fips")
        .unionByName(district_y.join(counties, ["commodity", "adc"]).select("commodity", "unit", "fips"))
        .unionByName(
            state_y.where(F.col("st_yield").isNotNull())
            .join(counties, ["commodity", "state"])
            .select("commodity", "unit", "fips")
        )
        .distinct()
    )
    out = (
        candidates.join(counties, ["commodity", "fips"])
        .join(county_y, ["commodity", "unit", "fips"], "left")
        .join(district_y, ["commodity", "unit", "adc"], "left")
        .join(state_y, ["commodity", "unit", "state"], "left")
        .withColumn("yield", F.coalesce("county_yield", "ad_yield", "st_yield"))
        .where(F.col("yield").isNotNull())
    )
    return out.select(
        "commodity",
        "unit",
        "fips",
        "adc",
        "state",
        "yield",
        "county_yield",
        "ad_yield",
        "st_yield",
        "st_irrigated",
        "st_partial",
        "st_none",
    )


def irrigation_yield_split(cube: DataFrame, fallback: DataFrame) -> DataFrame:
    """Irrigated and dry-land county yields; a missing dry-land yield is the
    irrigated one times the state's ratio of dry-land to irrigated yield."""
    practice = F.col("prodn_practice_desc")
    county = (
        cube.where((F.col("statisticcat_desc") == "YIELD") & (F.col("agg_level_desc") == "COUNTY"))
        .groupBy(
            "commodity",
            F.col("unit_desc").alias("unit"),
            F.concat(F.col("state_fips_code"), F.col("county_code")).alias("fips"),
        )
        .agg(
            _cube_mean(practice.isin(*IRRIGATED)).alias("irrigated_yield"),
            _cube_mean(practice.isin(*NOT_IRRIGATED)).alias("county_dryland"),
        )
    )
    ratio = F.when(
        F.col("st_irrigated") != 0, F.try_divide(F.col("st_none"), F.col("st_irrigated"))
    )
    return (
        fallback.join(county, ["commodity", "unit", "fips"])
        .where(F.col("irrigated_yield").isNotNull())
        .withColumn("ratio", ratio)
        .select(
            "fips",
            "commodity",
            "unit",
            "irrigated_yield",
            F.coalesce(F.col("county_dryland"), F.col("irrigated_yield") * F.col("ratio")).alias("dryland_yield"),
            "ratio",
        )
    )


def commodity_coverage(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Whether harvest, yield and price data exist for each commodity label."""
    rows = raw.where(
        (F.col("domain_desc") == "TOTAL")
        & is_readable(F.col("value"))
        & F.col("agg_level_desc").isin("STATE", "COUNTY")
    ).select(_label().alias("commodity"), "statisticcat_desc")
    stat = F.col("statisticcat_desc")
    flags = rows.where(F.col("commodity").isNotNull()).groupBy("commodity").agg(
        F.bool_or(stat.isin("AREA HARVESTED", "PRODUCTION")).alias("harvest"),
        F.bool_or(stat == "YIELD").alias("yield"),
    )
    priced = prices.select("commodity").where(F.col("commodity").isNotNull()).distinct().withColumn(
        "price", F.lit(True)
    )
    return flags.join(priced, "commodity", "left").select(
        "commodity", "harvest", "yield", F.coalesce(F.col("price"), F.lit(False)).alias("price")
    )


def irrigated_commodities(raw: DataFrame) -> DataFrame:
    """Labels with an explicit irrigated yield or harvested-area record."""
    return (
        raw.where(
            F.col("prodn_practice_desc").startswith("IRRIGATED")
            & F.col("statisticcat_desc").isin("YIELD", "AREA HARVESTED")
            & is_readable(F.col("value"))
        )
        .select(_label().alias("commodity"))
        .where(F.col("commodity").isNotNull())
        .distinct()
    )


def commodity_rollup(yields: DataFrame) -> DataFrame:
    """State yields repeated under each ancestor label, siblings averaged."""
    leaves = yields.where(F.col("unspecified").isNotNull()).select(
        "commodity", "location", "year", "unit", F.col("unspecified").alias("leaf")
    )
    return (
        leaves.withColumn("ancestor", F.explode(label_ancestors(F.col("commodity"))))
        .groupBy(F.col("ancestor").alias("commodity"), "location", "year", "unit")
        .agg(F.avg("leaf").alias("value"), F.count(F.lit(1)).alias("labels"))
    )


# ---------------------------------------------------------------- county prices

# Pounds in each mass unit that survey prices and yields are quoted in.
POUNDS_PER_UNIT = {"LB": 1.0, "CWT": 100.0, "TON": 2000.0, "TONS": 2000.0}

# Last-resort price rules: (label prefix, commodity whose price applies, multiplier).
DEFAULT_PRICE_RULES = (("HAYLAGE", "HAY", 0.2),)


def county_price(fallback: DataFrame, averages: DataFrame, rules=DEFAULT_PRICE_RULES) -> DataFrame:
    """Each county's state average price for a commodity, per unit of the
    county yield, trying the commodity, then its ancestors longest first, then
    the rules. Among convertible price units of the winning candidate, the
    smallest unit text is used."""
    keys = fallback.select("fips", "commodity", "unit").distinct()
    ancestors = label_ancestors(F.col("commodity"))
    # rank 0 is the label itself; rank k its k-th longest proper ancestor.
    chain = F.transform(
        F.reverse(ancestors), lambda a, i: F.struct(i.alias("rank"), a.alias("cand"), F.lit(1.0).alias("mult"))
    )
    rule_items = [
        F.when(
            F.col("commodity").startswith(prefix),
            F.struct(F.lit(1000 + k).alias("rank"), F.lit(target).alias("cand"), F.lit(mult).alias("mult")),
        )
        for k, (prefix, target, mult) in enumerate(rules)
    ]
    cands = F.concat(chain, F.filter(F.array(*rule_items), lambda x: x.isNotNull())) if rule_items else chain
    exploded = keys.select(
        "fips",
        "commodity",
        "unit",
        F.substring("fips", 1, 2).alias("state"),
        F.regexp_extract("unit", r"^(.*) / ACRE$", 1).alias("y_unit"),
        F.inline(cands),
    )
    pounds = F.create_map(*[F.lit(x) for kv in POUNDS_PER_UNIT.items() for x in kv])
    prices = averages.select(
        F.col("location").alias("state"),
        F.col("commodity").alias("cand"),
        F.col("unit").alias("p_unit"),
        F.col("price").cast("double").alias("p"),
        F.regexp_extract("unit", r"^\$ / (.*)$", 1).alias("x_unit"),
    ).where(F.col("p").isNotNull())
    joined = exploded.join(prices, ["state", "cand"])
    y, x = F.col("y_unit"), F.col("x_unit")
    per_y = (
        F.when((y != "") & (x == y), F.lit(1.0))
        .when(
            F.try_element_at(pounds, y).isNotNull() & F.try_element_at(pounds, x).isNotNull(),
            F.try_element_at(pounds, y) / F.try_element_at(pounds, x),
        )
    )
    priced = joined.withColumn("conv", per_y).where(F.col("conv").isNotNull() & (x != ""))
    best = priced.groupBy("fips", "commodity", "unit").agg(
        F.min(F.struct("rank", "p_unit", (F.col("p") * F.col("mult") * F.col("conv")).alias("price"), "cand")).alias("b")
    )
    out = keys.join(best, ["fips", "commodity", "unit"], "left")
    return out.select(
        "fips",
        "commodity",
        "unit",
        F.col("b.price").alias("price"),
        F.col("b.cand").alias("source_commodity"),
        F.when(F.col("b").isNull(), F.lit("unpriced")).otherwise(F.lit("ok")).alias("status"),
    )


def county_revenue(fallback: DataFrame, prices: DataFrame) -> DataFrame:
    """Gross revenue per acre: fallback yield times county price."""
    return fallback.select("fips", "commodity", "unit", "yield").join(
        prices.select("fips", "commodity", "unit", "price", "status"), ["fips", "commodity", "unit"]
    ).select(
        "fips", "commodity", "unit", "yield", "price",
        (F.col("yield") * F.col("price")).alias("revenue_per_acre"), "status",
    )


# ---------------------------------------------------------------- matrices

def commodity_matrix(long: DataFrame, row_key: str, column_key: str, measure: str, columns: list[str]) -> DataFrame:
    """Pivot a long measure into one row per ``row_key`` and one column per
    label in ``columns``. The column list is explicit, so Spark does not run
    a job to discover it and the output schema is stable."""
    return long.groupBy(row_key).pivot(column_key, columns).agg(F.first(measure, ignorenulls=True))


def matrix_to_long(wide: DataFrame, row_key: str, column_key: str, measure: str) -> DataFrame:
    """Unpivot a matrix back to (row_key, column_key, measure), dropping empty cells."""
    values = [c for c in wide.columns if c != row_key]
    return (
        wide.unpivot([row_key], values, column_key, measure)
        .where(F.col(measure).isNotNull())
    )
