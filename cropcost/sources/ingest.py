"""Landing jobs: farm folders, manifests, price files and regional budgets.

Every landed row keeps its provenance (the file it came from). Partitioned
writes use dynamic partition overwrite, so re-landing an authority replaces
its partitions instead of doubling its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcost.functions.text import (
    base_name,
    commodity_from_filename,
    farm_key,
    farm_of_file,
    first_segment,
    is_regional_price_file,
    parent_dir,
)

EXCLUDED_SEGMENTS = ("sql", ".git", "ext", "node_modules")


def listed_farm_keys(farm_sites: DataFrame) -> DataFrame:
    return farm_sites.select(farm_key(F.col("authority"), F.col("farm")).alias("farm")).distinct()


def manifest_discovery(manifest: DataFrame) -> DataFrame:
    """Every manifest row whose manifest file lies outside tool folders."""
    segments = F.split(F.col("source_file"), "/")
    excluded = F.array(*[F.lit(s) for s in EXCLUDED_SEGMENTS])
    return manifest.where(~F.coalesce(F.arrays_overlap(segments, excluded), F.lit(False))).select(
        "filename", "type", "location", "year", "commodity", F.col("source_file").alias("manifest")
    )


def price_listings(manifest: DataFrame) -> DataFrame:
    """Distinct (filename, location, year) listings of price files."""
    return manifest.where(F.col("type") == "prices").select("filename", "location", "year").distinct()


def price_list_import(manifest: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quotes of files that a manifest lists as prices, each given the
    location and year of its listing when it has none of its own."""
    listings = price_listings(manifest).select(
        F.col("filename").alias("price_file"),
        F.col("location").alias("listed_location"),
        F.col("year").alias("listed_year"),
    )
    joined = quotes.join(listings, quotes["source_file"] == listings["price_file"])
    return joined.select(
        "quote_id",
        "price_file",
        F.substring_index(F.col("price_file"), "/", 1).alias("authority"),
        "material",
        "price",
        "unit",
        F.coalesce(quotes["location"], F.col("listed_location")).alias("location"),
        F.coalesce(quotes["year"], F.col("listed_year")).cast("int").alias("year"),
    )


def catalog_file_listing(catalog: DataFrame, requirements: DataFrame, quotes: DataFrame) -> DataFrame:
    """Catalog files that contributed rows, with base name and folder."""
    paths = (
        catalog.select(F.col("source_file").alias("path"))
        .unionByName(requirements.select(F.col("source_file").alias("path")))
        .unionByName(quotes.select(F.col("source_file").alias("path")))
        .distinct()
    )
    name = base_name(F.col("path"))
    qualifies = name.isin("materials.csv", "material_requirements.csv") | F.exists(
        F.split(F.col("path"), "/"), lambda seg: seg.startswith("prices")
    )
    return paths.where(F.coalesce(qualifies, F.lit(False))).select(
        name.alias("name"), parent_dir(F.col("path")).alias("dir"), "path"
    )


def production_import(lines: DataFrame) -> DataFrame:
    """Regional crop budget lines, commodity filled from the file name."""
    return lines.select(
        "material",
        "location",
        "phase",
        "operation",
        F.coalesce(F.col("commodity"), commodity_from_filename(F.col("source_file"))).alias("commodity"),
        "unit",
        "amount",
        F.col("source_file").alias("filename"),
    )


def regional_price_import(quotes: DataFrame) -> DataFrame:
    """Quotes of the per-state regional price files."""
    return quotes.where(is_regional_price_file(F.col("source_file"))).select(
        "material", "location", F.col("year").cast("int").alias("year"), "price", "unit",
        F.col("source_file").alias("filename"),
    )


def contributing_files(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """Source files that contributed to the regional production and price tables."""
    production = lines.select(F.lit("production").alias("table_name"), F.col("source_file").alias("filename"))
    price = quotes.where(is_regional_price_file(F.col("source_file"))).select(
        F.lit("price").alias("table_name"), F.col("source_file").alias("filename")
    )
    return production.unionByName(price).distinct()


def commodity_from_filenames(lines: DataFrame) -> DataFrame:
    """Each budget file's commodity from its name, against those its lines state."""
    return (
        lines.groupBy(F.col("source_file").alias("filename"))
        .agg(F.array_sort(F.collect_set("commodity")).alias("stated"))
        .select(
            "filename",
            commodity_from_filename(F.col("filename")).alias("file_commodity"),
            "stated",
        )
        .select(
            "filename",
            "file_commodity",
            "stated",
            F.forall("stated", lambda c: c == F.col("file_commodity")).alias("agrees"),
        )
    )


def farm_file_counts(farm_sites: DataFrame, schedule: DataFrame, operations: DataFrame) -> DataFrame:
    """Rows of schedule and operation files per listed farm; missing when either is 0."""
    keys = listed_farm_keys(farm_sites)
    s = schedule.groupBy(farm_of_file(F.col("source_file")).alias("farm")).agg(F.count(F.lit(1)).alias("schedule_rows"))
    o = operations.groupBy(farm_of_file(F.col("source_file")).alias("farm")).agg(F.count(F.lit(1)).alias("operation_rows"))
    out = keys.join(s, "farm", "left").join(o, "farm", "left")
    sr = F.coalesce(F.col("schedule_rows"), F.lit(0)).cast("long")
    orr = F.coalesce(F.col("operation_rows"), F.lit(0)).cast("long")
    return out.select(
        "farm", sr.alias("schedule_rows"), orr.alias("operation_rows"), ((sr == 0) | (orr == 0)).alias("missing")
    )


def farm_rows(table: DataFrame, farm_sites: DataFrame) -> DataFrame:
    """Rows of a schedule or operation table whose farm folder is listed, with the farm key."""
    keyed = table.withColumn("farm", farm_of_file(F.col("source_file")))
    return keyed.join(listed_farm_keys(farm_sites), "farm", "left_semi")


def landed_tables(
    farm_sites: DataFrame,
    catalog: DataFrame,
    requirements: DataFrame,
    manifest: DataFrame,
    quotes: DataFrame,
    schedule: DataFrame,
    operations: DataFrame,
    authorities: DataFrame,
) -> dict[str, DataFrame]:
    """The rows an authority import lands, each stamped with ``provenance``
    (its source file, or its farm folder for farm files) and partitioned by
    ``land_authority``. ``authorities`` has one column, authority."""
    chosen = authorities.select(F.col("authority").alias("authority")).distinct()

    def own(df: DataFrame) -> DataFrame:
        auth = first_segment(F.col("source_file"))
        return df.withColumn("_auth", auth).join(
            chosen.withColumnRenamed("authority", "_auth"), "_auth", "left_semi"
        ).withColumnRenamed("_auth", "_authority")

    farms = own(farm_sites)
    lists = own(
        manifest.where((F.col("type") == "prices") & F.col("source_file").endswith("price_lists.csv"))
    )
    # A price file belongs to the authority that lists it, wherever it lies; to the first of several.
    price_files = lists.groupBy(F.col("filename").alias("source_file")).agg(F.min("_authority").alias("_authority"))
    keys = farms.select(farm_key(F.col("authority"), F.col("farm")).alias("farm")).distinct()

    def farm_child(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_farm", farm_of_file(F.col("source_file")))
        return keyed.join(keys.withColumnRenamed("farm", "_farm"), "_farm", "left_semi").withColumn(
            "_authority", F.substring_index(F.col("_farm"), "/", 1)
        ).withColumn("provenance", F.col("_farm")).drop("_farm")

    out = {
        "farm_sites": farms.withColumn("provenance", F.col("source_file")),
        "material_catalog": own(catalog).withColumn("provenance", F.col("source_file")),
        "material_requirements": own(requirements).withColumn("provenance", F.col("source_file")),
        "file_manifest": lists.withColumn("provenance", F.col("source_file")),
        "price_quotes": quotes.join(price_files, "source_file").withColumn("provenance", F.col("source_file")),
        "schedule_entries": farm_child(schedule),
        "operation_lines": farm_child(operations),
    }
    # The partition column is named land_authority so that it never clashes
    # with an 'authority' column of the landed table itself.
    return {k: v.withColumnRenamed("_authority", "land_authority") for k, v in out.items()}


def write_landed(tables: dict[str, DataFrame], out_dir: str, authorities: DataFrame) -> None:
    """Write each landed table partitioned by authority, replacing only the
    partitions of ``authorities`` (dynamic partition overwrite).

    An authority without rows in a table gets one placeholder row there, all
    null but for the partition, so that its earlier rows are replaced too;
    ``read_landed`` leaves placeholders out."""
    chosen = authorities.select(F.col("authority").alias("land_authority")).distinct()
    for name, df in tables.items():
        without = chosen.join(df.select("land_authority").distinct(), "land_authority", "left_anti")
        (
            df.unionByName(without, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("land_authority")
            .parquet(f"{out_dir}/{name}")
        )


def read_landed(table: DataFrame, out_dir: str, name: str) -> DataFrame:
    """The landed rows of one table; ``table`` gives its columns, so an empty one can be read too."""
    landed = table.sparkSession.read.schema(table.schema).parquet(f"{out_dir}/{name}")
    return landed.where(F.col("provenance").isNotNull())


def landing_report(tables: dict[str, DataFrame], out_dir: str, authorities: DataFrame) -> DataFrame:
    """Rows landed per (table_name, filename), read back from the landed tables."""
    chosen = authorities.select(F.col("authority").alias("land_authority")).distinct()
    parts = []
    for name, table in tables.items():
        landed = read_landed(table, out_dir, name).join(chosen, "land_authority", "left_semi")
        parts.append(
            landed.groupBy(F.col("provenance").alias("filename")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "filename", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
