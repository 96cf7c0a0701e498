"""Landing jobs: authorities, farm files, manifests and catalog files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcost.config import dataset_tag, output_path
from cropcost.sources import delivered, ingest
from cropcost.sources.tables import Tables


def authority_import(
    spark: SparkSession, data_dir: str, authorities: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Land the chosen authorities' farms, catalogs, requirements, price lists,
    price files and farm files, partitioned by authority with provenance, and
    report rows landed per table and source. Re-landing an authority replaces
    its partitions. By default every authority listed in the farm table is landed."""
    t = Tables(spark, data_dir)
    if authorities is None:
        chosen = t.farm_sites.select("authority").where(F.col("authority").isNotNull()).distinct()
    else:
        chosen = spark.createDataFrame([(a,) for a in authorities], "authority string")
    target = out_dir or output_path(spark, "landed", dataset_tag(data_dir))
    tables = ingest.landed_tables(
        t.farm_sites, t.material_catalog, t.material_requirements, t.file_manifest,
        t.price_quotes, t.schedule_entries, t.operation_lines, chosen,
    )
    ingest.write_landed(tables, target, chosen)
    return ingest.landing_report(tables, target, chosen)


def farm_file_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load schedule and operation files of listed farms, keyed by farm, and
    report per listed farm its row counts and whether a file is missing."""
    t = Tables(spark, data_dir)
    target = out_dir or output_path(spark, "farm_files", dataset_tag(data_dir))
    for name, table in (("schedule_entries", t.schedule_entries), ("operation_lines", t.operation_lines)):
        rows = ingest.farm_rows(table, t.farm_sites)
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
    counts = ingest.farm_file_counts(
        t.farm_sites,
        spark.read.parquet(f"{target}/schedule_entries"),
        spark.read.parquet(f"{target}/operation_lines"),
    )
    counts.where("missing").write.mode("overwrite").parquet(f"{target}/missing_farms")
    return counts


def manifest_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row of the tree as one table of listed files."""
    return ingest.manifest_discovery(Tables(spark, data_dir).file_manifest)


def catalog_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog files that contributed rows: materials, requirements and prices."""
    t = Tables(spark, data_dir)
    return ingest.catalog_file_listing(t.material_catalog, t.material_requirements, t.price_quotes)


def delivered_tree_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered authority folders into typed farm tables and report on every file they should have."""
    target = out_dir or output_path(spark, "delivered", dataset_tag(data_dir))
    return delivered.load_tree(Tables(spark, data_dir).delivered_files, target)
