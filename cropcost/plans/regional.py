"""Regional budget jobs: import, costing, differences, edits and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from cropcost.config import cut_lineage, dataset_tag, output_path
from cropcost.functions.text import is_readable, readable_double
from cropcost.operators import edits, exports, regional, suggestions
from cropcost.operators import survey as survey_ops
from cropcost.plans import survey, vocabulary
from cropcost.sources import ingest
from cropcost.sources.tables import Tables

PRODUCTION_SCHEMA = StructType(
    [
        StructField("material", StringType()),
        StructField("location", StringType()),
        StructField("phase", StringType()),
        StructField("operation", StringType()),
        StructField("commodity", StringType()),
        StructField("unit", StringType()),
        StructField("amount", DoubleType()),
    ]
)
PRICE_SCHEMA = StructType(
    [
        StructField("material", StringType()),
        StructField("location", StringType()),
        StructField("year", IntegerType()),
        StructField("price", DoubleType()),
        StructField("unit", StringType()),
    ]
)
YIELD_SCHEMA = StructType(
    [
        StructField("commodity", StringType()),
        StructField("location", StringType()),
        StructField("unit", StringType()),
        StructField("value", DoubleType()),
    ]
)
CATALOG_SCHEMA = StructType(
    [StructField("material", StringType()), StructField("class", StringType()), StructField("description", StringType())]
)

# The two states compared by default in regional differences.
DEFAULT_BASE_STATE = "CA"
DEFAULT_OTHER_STATE = "WA"


def production_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional budget lines with commodity filled from the file name, written
    as the production table."""
    target = out_dir or output_path(spark, "production", dataset_tag(data_dir))
    ingest.production_import(Tables(spark, data_dir).crop_budget_lines).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def regional_price_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quotes of the per-state price files, written as the regional price table."""
    target = out_dir or output_path(spark, "regional_price", dataset_tag(data_dir))
    ingest.regional_price_import(Tables(spark, data_dir).price_quotes).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def contributing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files behind the regional production and price tables."""
    t = Tables(spark, data_dir)
    return ingest.contributing_files(t.crop_budget_lines, t.price_quotes)


def commodity_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each budget file's commodity from its name, against its lines'."""
    return ingest.commodity_from_filenames(Tables(spark, data_dir).crop_budget_lines)


def crop_cost(spark: SparkSession, data_dir: str, keep_occupation_codes: bool = False) -> DataFrame:
    """Cost of each regional budget file, with unpriced and mismatched lines."""
    t = Tables(spark, data_dir)
    return regional.crop_cost(
        ingest.production_import(t.crop_budget_lines),
        ingest.regional_price_import(t.price_quotes),
        t.file_manifest,
        vocabulary.dimension(t, "regional"),
        keep_occupation_codes,
    )


def state_yields(raw: DataFrame) -> DataFrame:
    """Mean readable state yield under all production practices per label and state."""
    rows = raw.where(
        (F.col("statisticcat_desc") == "YIELD")
        & (F.col("agg_level_desc") == "STATE")
        & (F.col("prodn_practice_desc") == survey_ops.ALL_PRACTICES)
        & is_readable(F.col("value"))
    )
    label = survey_ops.commodity_label(F.col("commodity_desc"), F.col("class_desc"), F.col("util_practice_desc"))
    return rows.groupBy(label.alias("label"), F.col("state_fips_code").alias("state_fips")).agg(
        F.avg(readable_double(F.col("value"))).alias("y")
    )


def regional_difference(
    spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE_STATE, other: str = DEFAULT_OTHER_STATE
) -> DataFrame:
    """Net-return gap between two states' budgets split into four effects."""
    t = Tables(spark, data_dir)
    raw = t.survey_records
    market = survey_ops.price_averages(survey_ops.commodity_prices(raw))
    return regional.regional_difference(
        ingest.production_import(t.crop_budget_lines),
        ingest.regional_price_import(t.price_quotes),
        state_yields(raw),
        market,
        t.state_profiles,
        base,
        other,
    )


def regional_gap_causes(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE_STATE) -> DataFrame:
    """Every state's net-return gap to a base state, by yield, prices and each input."""
    t = Tables(spark, data_dir)
    market = survey_ops.price_averages(survey_ops.commodity_prices(t.survey_records))
    markets = cut_lineage(regional.state_markets(state_yields(t.survey_records), market, t.state_profiles))
    return regional.gap_causes(
        ingest.production_import(t.crop_budget_lines), ingest.regional_price_import(t.price_quotes), markets, base
    )


def county_net_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue less budgeted cost per acre for every county's crops, ranked within the county."""
    states = Tables(spark, data_dir).state_profiles
    return regional.county_net_return(survey.county_revenue(spark, data_dir), crop_cost(spark, data_dir), states)


def vocabulary_edit_batch(spark: SparkSession, data_dir: str, edit_list=edits.UNIT_SPELLING_EDITS,
                          out_dir: str | None = None) -> DataFrame:
    """Apply an ordered list of renames; write edited quotes and catalog and
    return the edited budget lines."""
    t = Tables(spark, data_dir)
    lines, quotes, catalog = edits.apply_edits(t.crop_budget_lines, t.price_quotes, t.material_catalog, edit_list)
    target = out_dir or output_path(spark, "edited", dataset_tag(data_dir))
    quotes.write.mode("overwrite").parquet(f"{target}/price_quotes")
    catalog.write.mode("overwrite").parquet(f"{target}/material_catalog")
    return lines.select(
        "source_file", "material", "location", "phase", "operation", "commodity", "unit", "amount"
    )


def catalog_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct catalog triples sorted by material, written as one CSV; the
    rows read back from that file are returned in file order."""
    target = out_dir or output_path(spark, "catalog_export", dataset_tag(data_dir))
    triples = Tables(spark, data_dir).material_catalog.select("material", "class", "description").distinct()
    exports.write_single_csv(triples, target, ["material", "class", "description"])
    return exports.read_csv(spark, target, CATALOG_SCHEMA)


def _per_file_roundtrip(spark, df: DataFrame, target: str, order, schema: StructType) -> DataFrame:
    exports.write_csv_per_file(df, target, "filename", order)
    return exports.read_csv_per_file(spark, target, schema, "filename")


def production_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct production rows, one sorted CSV per source file; returns the rows read back."""
    target = out_dir or output_path(spark, "production_export", dataset_tag(data_dir))
    prod = ingest.production_import(Tables(spark, data_dir).crop_budget_lines).distinct()
    back = _per_file_roundtrip(spark, prod, target, ["phase", "material", "operation", "commodity"], PRODUCTION_SCHEMA)
    return back.select(*[f.name for f in PRODUCTION_SCHEMA.fields], "filename")


def price_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional price rows, duplicates kept, one CSV per file sorted by material
    and unit; returns the rows read back."""
    target = out_dir or output_path(spark, "price_export", dataset_tag(data_dir))
    prices = ingest.regional_price_import(Tables(spark, data_dir).price_quotes)
    back = _per_file_roundtrip(spark, prices, target, ["material", "unit"], PRICE_SCHEMA)
    return back.select(*[f.name for f in PRICE_SCHEMA.fields], "filename")


def regional_yields(t: Tables) -> DataFrame:
    """Regional yield table derived from the survey: mean state yield under
    all production practices per commodity, state and unit, filed per state
    as '<ST>-yields.csv'."""
    raw = t.survey_records
    rows = raw.where(
        (F.col("statisticcat_desc") == "YIELD")
        & (F.col("agg_level_desc") == "STATE")
        & (F.col("prodn_practice_desc") == survey_ops.ALL_PRACTICES)
        & is_readable(F.col("value"))
    )
    label = survey_ops.commodity_label(F.col("commodity_desc"), F.col("class_desc"), F.col("util_practice_desc"))
    states = F.broadcast(
        t.state_profiles.select(
            F.lpad(F.trim("state_fips"), 2, "0").alias("state_fips_code"), F.col("state_abbr")
        ).groupBy("state_fips_code").agg(F.min("state_abbr").alias("location"))
    )
    return (
        rows.join(states, "state_fips_code")
        .groupBy(label.alias("commodity"), "location", F.col("unit_desc").alias("unit"))
        .agg(F.avg(readable_double(F.col("value"))).alias("value"))
        .withColumn("filename", F.concat(F.col("location"), F.lit("-yields.csv")))
    )


def yield_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regional yields, one CSV per state file ordered by location, commodity
    and unit; returns the rows read back."""
    target = out_dir or output_path(spark, "yield_export", dataset_tag(data_dir))
    back = _per_file_roundtrip(
        spark, regional_yields(Tables(spark, data_dir)), target, ["location", "commodity", "unit"], YIELD_SCHEMA
    )
    return back.select(*[f.name for f in YIELD_SCHEMA.fields], "filename")


def regional_yield_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yields implied by regional budgets against surveyed yields."""
    t = Tables(spark, data_dir)
    yields = survey_ops.yield_by_irrigation(survey_ops.annual_cube(t.survey_records))
    return regional.regional_yield_gap(ingest.production_import(t.budget_harvest_lines), yields, t.state_profiles)


def name_suggestions(
    spark: SparkSession, data_dir: str, distance: int = suggestions.GREATEST_DISTANCE, out_dir: str | None = None
) -> DataFrame:
    """The nearest known names of every material, unit and crop that is unknown.

    The best suggestions for materials and units are also written as edits,
    which :func:`read_edits` reads for :func:`vocabulary_edit_batch`.
    """
    t = Tables(spark, data_dir)

    def counted(df: DataFrame, kind: str, column: str, number: str) -> DataFrame:
        named = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias(number))
        return named.select(F.lit(kind).alias("kind"), "name", number)

    used = t.operation_lines.select("material", "unit")
    for table in (t.price_quotes, t.crop_budget_lines):
        used = used.unionByName(table.select("material", "unit"))
    sound = vocabulary.dimension(t).where("status = 'ok'").select(F.col("unit").alias("name"))
    market = survey_ops.price_averages(survey_ops.commodity_prices(t.survey_records))
    known_materials = counted(t.material_catalog, "material", "material", "rows")
    known_crops = counted(market, "crop", "commodity", "rows")
    known = known_materials.unionByName(counted(t.material_catalog, "unit", "unit", "rows").join(sound, "name", "left_semi")).unionByName(known_crops)
    unknown = (
        counted(used, "material", "material", "uses").join(known_materials, "name", "left_anti")
        .unionByName(counted(used, "unit", "unit", "uses").join(sound, "name", "left_anti"))
        .unionByName(counted(ingest.production_import(t.crop_budget_lines), "crop", "commodity", "uses").join(known_crops, "name", "left_anti"))
    )
    found = cut_lineage(suggestions.suggest_names(cut_lineage(unknown), cut_lineage(known), distance))
    renames = found.where("best and kind in ('material', 'unit')").select(
        F.concat(F.lit("replace_"), "kind").alias("kind"), F.col("name").alias("old"), F.col("suggestion").alias("new")
    )
    renames.write.mode("overwrite").parquet(out_dir or output_path(spark, "suggested_edits", dataset_tag(data_dir)))
    return found


def read_edits(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """Written edits as a list; none of their new names is edited itself, so their order doesn't matter."""
    return sorted(map(tuple, spark.read.parquet(path).select("kind", "old", "new").collect()))
