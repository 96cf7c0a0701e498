"""Named tables over editions of CSV folders.

An edition is a folder with one CSV folder per table. A name in the catalog
points to the table of one edition, and can be pointed to that of another
without moving data or changing the jobs that read it by name. Nulls are
written as empty fields and empty strings as "", so both come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcost.sources.files import CSV_OPTIONS

#: A file whose fields hold line breaks is read by one task, so files stay this short.
RECORDS_PER_FILE = 1_000_000

# With "\n" alone as the end of a record, a carriage return in a field is kept.
_READ = {**CSV_OPTIONS, "lineSep": "\n"}
_WRITE = {**{k: v for k, v in _READ.items() if k.startswith(("header", "escape", "ignore", "lineSep"))}, "nullValue": "", "emptyValue": '""'}


def write_edition(frames: dict[str, DataFrame], folder: str) -> None:
    """Write each table of an edition as CSV with a header, replacing an earlier run's."""
    for name, frame in frames.items():
        frame.write.mode("overwrite").options(**_WRITE).option("maxRecordsPerFile", RECORDS_PER_FILE).csv(f"{folder}/{name}")


def point_tables(spark: SparkSession, frames: dict[str, DataFrame], folder: str, database: str) -> None:
    """Let the names in ``database`` stand for the tables of the edition in ``folder``.

    Names that the catalog doesn't have yet are registered with the columns of
    ``frames``; of the others only the location changes.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, frame in frames.items():
        table, location = f"{database}.{name}", f"{folder}/{name}"
        if spark.catalog.tableExists(table):
            quoted = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=location, source="csv", schema=frame.schema, **_READ)
