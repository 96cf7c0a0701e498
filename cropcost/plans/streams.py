"""Streaming jobs: deduplicated quotes and survey price averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcost.config import dataset_tag, output_path, streaming_checkpoint
from cropcost.sources.tables import table_path
from cropcost.streaming import merge


def price_quote_stream_dedup(spark: SparkSession, data_dir: str, table_root: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Stream price quotes into a table of distinct quote contents, collapsing
    re-imported copies and keeping first and last load times."""
    tag = dataset_tag(data_dir)
    root = table_root or output_path(spark, "quote_dedup", tag)
    table = merge.run_merge_stream(
        spark, table_path(data_dir, "price_quotes"), root,
        checkpoint or streaming_checkpoint(spark, f"quote_dedup-{dataset_tag(data_dir + root)}"),
        prepare=lambda s: s, partial=merge.quote_partial, reduce=merge.quote_reduce, keys=merge.QUOTE_KEY,
    )
    return merge.deduplicated_quotes(table)


def survey_stream_ingest(spark: SparkSession, data_dir: str, table_root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Stream survey extracts and keep the average price received per state,
    commodity and unit current."""
    tag = dataset_tag(data_dir)
    root = table_root or output_path(spark, "survey_price_stream", tag)
    table = merge.run_merge_stream(
        spark, table_path(data_dir, "survey_records"), root,
        checkpoint or streaming_checkpoint(spark, f"survey_price_stream-{dataset_tag(data_dir + root)}"),
        prepare=merge.survey_prepare, partial=merge.survey_partial, reduce=merge.survey_reduce, keys=merge.PRICE_KEY,
    )
    return merge.survey_averages(table)
