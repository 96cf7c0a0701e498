"""Farm jobs: inputs, implied inputs, prices, costs, timing and net return.

``FarmModel`` builds the shared intermediate frames of one data folder
lazily, so a job touches only the tables it needs. The unit dimension and
the requirement paths are small catalog-sized frames that are checkpointed
once and reused by every join that needs them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcost.config import cut_lineage, dataset_tag, output_path
from cropcost.functions.text import farm_of_file, first_segment, null_safe_key
from cropcost.functions.units import atom_table, unit_dimension, unit_terms, units_of, with_conversion
from cropcost.operators import bom, costing, farm, geography, pricing
from cropcost.operators import survey as survey_ops
from cropcost.plans import regional, vocabulary
from cropcost.sources import delivered, ingest
from cropcost.sources.tables import Tables

class FarmModel:
    def __init__(self, spark: SparkSession, data_dir: str, tables: Tables | None = None):
        self.spark = spark
        self.t = tables or Tables(spark, data_dir)

    @cached_property
    def farms(self) -> DataFrame:
        """Listed farms with places, budget year and commodity key."""
        listed = farm.listed_farms(self.t.farm_sites)
        fips = geography.normalized_fips(F.col("location"))
        states = self.t.state_profiles.select(
            geography.padded_state_fips(F.col("state_fips")).alias("state_fips"), "state_abbr"
        ).groupBy("state_fips").agg(F.min("state_abbr").alias("state_abbr"))
        placed = listed.withColumn("fips", fips).withColumn("state_fips", geography.state_of_fips(F.col("fips")))
        return (
            placed.join(F.broadcast(states), "state_fips", "left")
            .join(farm.budget_years(self.t.schedule_entries), "farm", "left")
            .withColumn("commodity_key", F.upper(F.trim("commodity")))
        )

    @cached_property
    def lines(self) -> DataFrame:
        return farm.farm_lines(self.t.operation_lines, self.farms)

    @cached_property
    def edges(self) -> DataFrame:
        return bom.requirement_edges(self.t.material_requirements)

    @cached_property
    def quotes(self) -> DataFrame:
        return ingest.price_list_import(self.t.file_manifest, self.t.price_quotes)

    @cached_property
    def dim(self) -> DataFrame:
        """Unit dimension over every unit string the costing joins compare."""
        return vocabulary.dimension(self.t, "farm")

    @cached_property
    def paths(self) -> DataFrame:
        return bom.requirement_paths(self.edges, self.dim)

    @cached_property
    def exploded(self) -> DataFrame:
        # Read by the price demand, the price choice and the costing: written
        # once so that each reads the exploded lines instead of recomputing them.
        return cut_lineage(bom.explode_requirements(self.lines, self.paths, self.dim))

    @cached_property
    def resolved(self) -> DataFrame:
        return pricing.resolve_prices(self.exploded.select("farm", "material"), self.farms, self.quotes)

    @cached_property
    def priced(self) -> DataFrame:
        classed = farm.with_class(self.exploded, self.t.material_catalog)
        return costing.priced_lines(classed, self.resolved, self.dim)

    @cached_property
    def op_cost(self) -> DataFrame:
        return costing.operation_cost(self.priced, self.farms)

    @cached_property
    def timeline(self) -> DataFrame:
        """Monthly cost and running total of each farm."""
        costs = self.op_cost.where(F.col("class").isNull()).select("farm", "operation", "cost")
        occurrences = (
            farm.schedule_intervals(self.t.schedule_entries)
            .where(F.col("start").isNotNull())
            .join(self.farms.select("farm"), "farm")
            .join(costs, ["farm", "operation"])
        )
        return farm.farm_months(occurrences.select("farm", "start", "months", "cost"))

    @cached_property
    def returns(self) -> DataFrame:
        """Revenue, cost and net return of each farm."""
        yields = self.t.schedule_entries.where(F.col("yield").isNotNull()).select(
            farm_of_file(F.col("source_file")).alias("farm"), "yield", "unit"
        )
        market = survey_ops.price_averages(survey_ops.commodity_prices(self.t.survey_records))
        return costing.net_return(self.farms, yields, costing.farm_costs(self.op_cost), market)

    @cached_property
    def per_farm(self) -> DataFrame:
        return self.farms.select("farm", "authority", "commodity_key", "size_value").join(
            costing.farm_costs(self.op_cost), "farm", "left"
        )


def input_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount of each input per farm, class, material and unit."""
    m = FarmModel(spark, data_dir)
    return farm.input_totals(m.lines, m.t.material_catalog)


def explode_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation lines plus the inputs they imply through the requirements."""
    m = FarmModel(spark, data_dir)
    return m.exploded.select("farm", "operation", "root_material", "material", "depth", "amount", "unit", "path")


def resolve_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per farm, material and unit, by place and budget year."""
    return FarmModel(spark, data_dir).resolved


def operation_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per farm operation, in total, per unit of size and by class."""
    return FarmModel(spark, data_dir).op_cost


def cost_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost and running total per farm, spreading each scheduled
    operation's cost over the months it runs."""
    return FarmModel(spark, data_dir).timeline.select("farm", "month", "cost", "cumulative_cost")


def net_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue from scheduled yields at state market prices, less cost."""
    return FarmModel(spark, data_dir).returns


def delivered_net_return(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Net return of every farm in delivered authority folders, from their raw CSV files.

    Landed tables, bad records and the farms' results are written below
    ``out_dir``. An authority with a bad record has no farms there.
    """
    target = out_dir or output_path(spark, "delivered_net_return", dataset_tag(data_dir))
    given = Tables(spark, data_dir)
    landed = delivered.load_farm_tables(given.delivered_files, f"{target}/landed")
    landed["farm_sites"] = landed["farm_sites"].where("farm is not null")
    m = FarmModel(spark, data_dir, given.replaced(landed))
    m.op_cost = cut_lineage(m.op_cost)  # read by the costs and by the counts
    unpriced = m.op_cost.where("class is null").groupBy("farm").agg(F.sum("unpriced_lines").alias("unpriced_lines"))
    results = m.returns.join(unpriced, "farm", "left").fillna(0, ["unpriced_lines"])
    results.write.mode("overwrite").parquet(f"{target}/farm_returns")
    return spark.read.schema(results.schema).parquet(f"{target}/farm_returns")


def farm_switch_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm plan, the price per ton that covers its costs and the one that matches the county's best crop."""
    m = FarmModel(spark, data_dir)
    alias = F.create_map(*[F.lit(x) for pair in costing.YIELD_UNIT_ALIASES.items() for x in pair])
    harvests = m.t.schedule_entries.where("start is not null and yield is not null").select(
        farm_of_file(F.col("source_file")).alias("farm"), "yield", F.coalesce(F.try_element_at(alias, F.col("unit")), "unit").alias("unit"),
        F.lit("[ston_av]").alias("ton"),
    )
    units = cut_lineage(unit_dimension(units_of(harvests, harvests.select(F.col("ton").alias("unit")))))
    tons = with_conversion(harvests, units, "unit", "ton", prefix="ton").select("farm", (F.col("yield") * F.col("ton_ratio")).alias("tons"))
    return farm.switch_prices(m.timeline, m.farms, tons, regional.county_net_return(spark, data_dir))


def farm_cost_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm production cost per unit of size by authority and commodity."""
    return costing.farm_cost_by_commodity(FarmModel(spark, data_dir).per_farm)


def farm_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile farm cost per unit of size."""
    return costing.farm_cost_quantiles(FarmModel(spark, data_dir).per_farm)


def integrity_check(m: FarmModel) -> DataFrame:
    """Keys that would drop out of a cost unseen, with their hit counts."""
    catalog = m.t.material_catalog.select("material").distinct()

    def report(df: DataFrame, check: str, key) -> DataFrame:
        return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("hits")).select(
            F.lit(check).alias("check_name"), "key", "hits"
        )

    lines = m.lines
    unknown_material = report(
        lines.join(catalog, "material", "left_anti"), "unknown_material", null_safe_key(F.col("farm"), F.col("material"))
    )
    unit_status = m.dim.select("unit", "status")
    unknown_unit = report(
        lines.join(unit_status, "unit").where(F.col("status") != "ok"), "unknown_unit", null_safe_key(F.col("unit"))
    )
    unpriced = report(
        m.exploded.join(m.resolved.select("farm", "material").distinct(), ["farm", "material"], "left_anti"),
        "unpriced_input",
        null_safe_key(F.col("farm"), F.col("material")),
    )
    dup = (
        m.quotes.groupBy(null_safe_key(F.col("price_file"), F.col("material"), F.col("unit")).alias("key"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") > 1)
        .select(F.lit("duplicate_price").alias("check_name"), "key", "hits")
    )
    scheduled = m.t.schedule_entries.select(
        farm_of_file(F.col("source_file")).alias("farm"), "operation"
    ).distinct()
    unscheduled = report(
        lines.join(scheduled, ["farm", "operation"], "left_anti"),
        "unscheduled_operation",
        null_safe_key(F.col("farm"), F.col("operation")),
    )
    missing = report(
        m.t.material_requirements.join(catalog.withColumnRenamed("material", "requires"), "requires", "left_anti"),
        "missing_requirement",
        null_safe_key(F.col("authority"), F.col("requires")),
    )
    out = unknown_material
    for part in (unknown_unit, unpriced, dup, unscheduled, missing):
        out = out.unionByName(part)
    return out.where(F.col("hits") > 0)


def integrity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the integrity report table and return it."""
    target = out_dir or output_path(spark, "integrity_report", dataset_tag(data_dir))
    integrity_check(FarmModel(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def farm_fuel_outlook(
    spark: SparkSession, data_dir: str, material: str = "Equipment Fuel", first_year: int = 2000, last_year: int = 2030
) -> DataFrame:
    """Each farm's machine fuel at the off-road prices of every year of the state series."""
    m = FarmModel(spark, data_dir)
    gallon = unit_dimension(spark.createDataFrame([("[gal_us]",)], "unit string"))
    dim = m.dim.join(gallon, "unit", "left_anti").unionByName(gallon)
    lines = bom.explode_requirements(m.lines, m.paths, m.dim).where((F.col("material") == material) & F.col("amount").isNotNull())
    lines = with_conversion(lines.withColumn("gallon", F.lit("[gal_us]")), dim, "unit", "gallon", prefix="fuel")
    gallons = lines.where("fuel_ratio is not null").select("farm", (F.col("amount") * F.col("fuel_ratio")).alias("gallons"))
    codes = geography.state_dimension(m.t.state_profiles).groupBy(F.col("fips").alias("state_fips")).agg(F.min("name").alias("state"))
    prices = geography.fuel_price_series(m.t.state_profiles).join(codes, "state").select("state_fips", "year", "offroad")
    return farm.fuel_outlook(gallons, m.farms, prices, first_year, last_year)


# ----------------------------------------------------------------- units

def unit_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defined atom in base atoms, with the number of unit strings in the tables that it occurs in."""
    terms = unit_terms(vocabulary.table_units(Tables(spark, data_dir))).where(F.col("atom").isNotNull())
    uses = terms.groupBy("atom").agg(F.count_distinct("unit").alias("uses"))
    return atom_table(spark).join(uses, "atom", "left").fillna(0, ["uses"])


def unit_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of every unit string in the tables."""
    return unit_terms(vocabulary.table_units(Tables(spark, data_dir)))


def unit_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit string in the tables as a factor and base-unit exponents."""
    t = Tables(spark, data_dir)
    units = vocabulary.table_units(t)
    return vocabulary.dimension(t).join(units, "unit", "left_semi").select("unit", "factor", "dims", "status")


def unit_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each material's catalog unit and its quote units measure the same thing."""
    t = Tables(spark, data_dir)
    cat = t.material_catalog.where(F.col("unit").isNotNull()).select(
        "material", "authority", F.col("unit").alias("unit_a")
    ).distinct()
    q = t.price_quotes.where(F.col("unit").isNotNull()).select(
        "material",
        first_segment(F.col("source_file")).alias("authority"),
        F.regexp_replace("unit", r"^us\$/", "").alias("unit_b"),
    ).distinct()
    pairs = cat.join(q, ["material", "authority"]).select("unit_a", "unit_b").distinct()
    j = with_conversion(pairs, vocabulary.dimension(t, "farm"), "unit_a", "unit_b", prefix="cf")
    conformant = (
        F.when(F.col("cf_status") == "ok", F.lit(True))
        .when(F.col("cf_status") == "nonconformant", F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
    return j.select("unit_a", "unit_b", conformant.alias("conformant"))


def unit_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation amounts restated in each catalog unit of their material."""
    m = FarmModel(spark, data_dir)
    cat = (
        m.t.material_catalog.where(F.col("unit").isNotNull() & F.col("authority").isNotNull())
        .select("authority", "material", F.col("unit").alias("to_unit"))
        .distinct()
    )
    j = m.lines.join(cat, ["authority", "material"])
    j = with_conversion(j, m.dim, "unit", "to_unit", prefix="uc")
    return j.select(
        "farm", "operation", "material", "amount", "unit", "to_unit",
        (F.col("amount") * F.col("uc_ratio")).alias("converted"),
        F.col("uc_status").alias("status"),
    )


# ----------------------------------------------------------------- schedules and graph

def schedule_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, months, days and exclusive end of each schedule row."""
    return farm.schedule_intervals(Tables(spark, data_dir).schedule_entries)


def schedule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping pairs of schedule rows of the same farm."""
    return farm.schedule_overlaps(farm.schedule_intervals(Tables(spark, data_dir).schedule_entries))


def requirement_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials whose requirements loop back to themselves."""
    return bom.requirement_cycles(Tables(spark, data_dir).material_requirements)


def geography_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized farm codes with district, state code, sales tax and limits."""
    t = Tables(spark, data_dir)
    return geography.geography_enrich(t.farm_sites, t.state_profiles, t.survey_records)


# ----------------------------------------------------------------- prices

def price_list_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quotes of listed price files with their listing's place and year,
    written partitioned by authority."""
    t = Tables(spark, data_dir)
    target = out_dir or output_path(spark, "price_list_import", dataset_tag(data_dir))
    quotes = ingest.price_list_import(t.file_manifest, t.price_quotes)
    quotes.withColumn("part_authority", F.col("authority")).write.mode("overwrite").partitionBy(
        "part_authority"
    ).parquet(target)
    return spark.read.parquet(target).drop("part_authority")


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles per material, unit, place and year."""
    t = Tables(spark, data_dir)
    return pricing.price_quantiles(ingest.price_list_import(t.file_manifest, t.price_quotes))


def price_change_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of the mean listed price."""
    t = Tables(spark, data_dir)
    return pricing.price_change_index(ingest.price_list_import(t.file_manifest, t.price_quotes))
