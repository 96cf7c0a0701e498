"""Survey jobs: prices received, yields, harvest, coverage and county prices."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcost.config import cut_lineage, dataset_tag, output_path
from cropcost.operators import survey as ops
from cropcost.sources import editions
from cropcost.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_records")


def _shared_cube(raw: DataFrame) -> DataFrame:
    """The annual cube, checkpointed for jobs whose branches all read it, so
    the extract is scanned once per job instead of once per branch."""
    return cut_lineage(ops.annual_cube(raw))


def survey_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """State annual prices received, labelled with class and use, in cents."""
    return ops.commodity_prices(_raw(spark, data_dir))


def survey_price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price received per state, commodity and unit over all years."""
    prices = ops.commodity_prices(_raw(spark, data_dir))
    return ops.price_averages(prices).orderBy(
        F.asc_nulls_last("location"), F.asc_nulls_last("commodity")
    )


def survey_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable values and suppression codes per commodity, statistic, level and year."""
    return ops.quality_report(_raw(spark, data_dir))


def survey_county_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties reporting readable values per commodity, statistic and year."""
    return ops.county_reach(_raw(spark, data_dir))


def harvest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irrigated acres, acres harvested and production per commodity, place and year."""
    return ops.harvest_summary(ops.annual_cube(_raw(spark, data_dir)))


def yield_by_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """State yields pivoted by irrigation practice."""
    return ops.yield_by_irrigation(ops.annual_cube(_raw(spark, data_dir)))


def county_yield_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """County yields falling back to district and state."""
    return ops.county_yield_fallback(_shared_cube(_raw(spark, data_dir)))


def commodity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which commodities have harvest, yield and price data."""
    raw = _raw(spark, data_dir)
    return ops.commodity_coverage(raw, ops.commodity_prices(raw))


def irrigated_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities with an explicit irrigated yield or harvest record."""
    return ops.irrigated_commodities(_raw(spark, data_dir))


def commodity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """State yields averaged under every ancestor of their label."""
    return ops.commodity_rollup(ops.yield_by_irrigation(ops.annual_cube(_raw(spark, data_dir))))


def county_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's state price per unit of its yield, with parent fallback."""
    raw = _raw(spark, data_dir)
    fallback = cut_lineage(ops.county_yield_fallback(_shared_cube(raw)))
    averages = ops.price_averages(ops.commodity_prices(raw))
    return ops.county_price(fallback, averages)


def county_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per acre per county and commodity."""
    raw = _raw(spark, data_dir)
    fallback = cut_lineage(ops.county_yield_fallback(_shared_cube(raw)))
    averages = ops.price_averages(ops.commodity_prices(raw))
    return ops.county_revenue(fallback, ops.county_price(fallback, averages))


def irrigation_yield_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irrigated and dry-land county yields, dry-land filled by the state ratio."""
    cube = _shared_cube(_raw(spark, data_dir))
    return ops.irrigation_yield_split(cube, ops.county_yield_fallback(cube))


def commodity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-by-commodity matrix of fallback yields in bushels-or-other per acre.

    One column per commodity label (unit appended), one row per county. The
    label list is the bounded commodity vocabulary, gathered first so that
    the pivot has an explicit column list.
    """
    fallback = cut_lineage(ops.county_yield_fallback(_shared_cube(_raw(spark, data_dir))))
    long = fallback.select(
        "fips", F.concat_ws(" | ", "commodity", "unit").alias("label"), F.col("yield")
    )
    labels = [r[0] for r in long.select("label").distinct().orderBy("label").collect()]
    return ops.commodity_matrix(long, "fips", "label", "yield", labels)


SUMMARY_TABLES = (
    "harvest_summary",
    "yield_by_irrigation",
    "county_yield_fallback",
    "survey_commodity_prices",
    "survey_price_averages",
    "commodity_coverage",
)


def summary_frames(raw: DataFrame) -> dict[str, DataFrame]:
    """The six survey summary tables."""
    prices = ops.commodity_prices(raw)
    cube = _shared_cube(raw)
    return {
        "harvest_summary": ops.harvest_summary(cube),
        "yield_by_irrigation": ops.yield_by_irrigation(cube),
        "county_yield_fallback": ops.county_yield_fallback(cube),
        "survey_commodity_prices": prices,
        "survey_price_averages": ops.price_averages(prices),
        "commodity_coverage": ops.commodity_coverage(raw, prices),
    }


def build_survey_summary(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the six survey summary tables under ``out_dir``, replacing any
    earlier version, and return their row counts."""
    for name, frame in summary_frames(raw).items():
        frame.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    counts = [
        spark.read.parquet(f"{out_dir}/{name}").groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows")
        )
        for name in SUMMARY_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def survey_summary_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the survey summary tables and report their row counts."""
    return build_survey_summary(spark, _raw(spark, data_dir), out_dir or output_path(spark, "survey_summary", dataset_tag(data_dir)))


#: Names under which other jobs read the summaries, and the summary behind each.
PUBLISHED_NAMES = {
    "commodity_harvest": "harvest_summary",
    "commodity_yield": "yield_by_irrigation",
    "commodity_county_yield": "county_yield_fallback",
    "commodity_price": "survey_commodity_prices",
    "commodity_list": "commodity_coverage",
}


def external_summary_tables(
    spark: SparkSession, data_dir: str, first_until: int = 2010, out_dir: str | None = None, database: str = "survey_summaries"
) -> DataFrame:
    """Publish the survey summaries as named tables, first of the years up to ``first_until``, then of all years.

    Each edition has its own folders, so both stay readable. Afterwards the
    names in ``database`` point to the full edition. The result has the rows and
    null fields of each edition's tables, as read by name.
    """
    target = out_dir or output_path(spark, "external_summaries", dataset_tag(data_dir))
    raw = _raw(spark, data_dir)
    read = []
    for edition, rows in {"first": raw.where(F.col("year").try_cast("int") <= first_until), "full": raw}.items():
        summaries = summary_frames(rows)
        frames = {name: summaries[summary] for name, summary in PUBLISHED_NAMES.items()}
        editions.write_edition(frames, f"{target}/{edition}")
        editions.point_tables(spark, frames, f"{target}/{edition}", database)
        counts = []
        for name in frames:
            table = spark.table(f"{database}.{name}")
            nulls = reduce(add, [F.col(c).isNull().cast("long") for c in table.columns])
            counts.append(table.agg(
                F.lit(edition).alias("edition"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(nulls), F.lit(0)).alias("nulls"),
            ))
        read.append(cut_lineage(reduce(DataFrame.unionByName, counts)))  # before the names move on
    return reduce(DataFrame.unionByName, read)
