"""Streaming merges into versioned tables.

Each job reads its input table as a file stream and, per micro-batch,
merges a partial aggregate of the batch into a keyed table (see
``cropcost.sources.store``). Version ``n + 1`` is always built from version
``n`` and batch ``n``: when a batch is replayed after a failure, the same
version is rewritten from the same inputs, so no row is counted twice and
none is lost. Progress is checkpointed under the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcost.operators import survey as survey_ops
from cropcost.operators.budget_docs import current_documents
from cropcost.sources import store

QUOTE_KEY = ("source_file", "material", "location", "year", "price", "unit")
PRICE_KEY = ("location", "commodity", "unit")


def stream_location(source: str, files: list[str]) -> tuple[str, str | None]:
    """Folder to stream and the file-name filter within it. A table stored as
    a folder streams that folder; a table stored as one file streams its
    parent folder, filtered to that file's name."""
    src = source.rstrip("/")
    if any(f.rstrip("/").endswith("/" + src.rsplit("/", 1)[-1]) for f in files):
        folder, name = src.rsplit("/", 1)
        return folder, name
    return src, None


def run_merge_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    prepare,
    partial,
    reduce,
    keys,
    files_per_batch: int = 100,
) -> DataFrame:
    """Stream the Parquet files at ``source`` through ``prepare`` (stateless)
    and merge each batch's ``partial`` into the table with ``reduce``.
    Runs until every available file is processed, then stops and returns the
    table. A merge rewrites the buckets of the keys that the batch has."""
    batch_view = spark.read.parquet(source)
    reader = spark.readStream.schema(batch_view.schema).option("maxFilesPerTrigger", files_per_batch)
    folder, name = stream_location(source, batch_view.inputFiles())
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge_into(spark, table_root, partial(batch), reduce, keys, version=batch_id + 1)

    query = (
        prepare(stream).writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = store.read_latest(spark, table_root)
    # Without any file there was no batch, and so no table.
    return reduce(partial(prepare(batch_view.limit(0)))) if table is None else table


# ----------------------------------------------------------------- price quotes

def quote_partial(batch: DataFrame) -> DataFrame:
    """Per distinct quote content: load-time bounds, copies and first quote id."""
    return batch.groupBy(*QUOTE_KEY).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("loaded_at", "quote_id")).alias("first"),
    )


def quote_reduce(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*QUOTE_KEY).agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("copies").alias("copies"),
        F.min("first").alias("first"),
    )


def deduplicated_quotes(table: DataFrame) -> DataFrame:
    return table.select(
        *QUOTE_KEY, "first_loaded_at", "last_loaded_at", "copies", F.col("first.quote_id").alias("first_quote_id")
    )


# ----------------------------------------------------------------- budget documents

def docs_partial(batch: DataFrame) -> DataFrame:
    return current_documents(batch)


def docs_reduce(parts: DataFrame) -> DataFrame:
    return current_documents(parts)


# ----------------------------------------------------------------- survey prices

def survey_prepare(stream: DataFrame) -> DataFrame:
    return survey_ops.commodity_prices(stream)


def survey_partial(batch: DataFrame) -> DataFrame:
    return survey_ops.price_partials(batch)


def survey_reduce(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*PRICE_KEY).agg(
        F.sum("price_sum").cast("decimal(30,2)").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
    )


def survey_averages(table: DataFrame) -> DataFrame:
    return survey_ops.averages_from_partials(table)
