"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cropcost.config import checkpoint_dir
from cropcost.llm import decontamination, near_duplicates, packing, pseudonyms, quality_model, queries
from cropcost.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, queries.quality_classifier(spark, data_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses."""
    return pseudonyms.pseudonymize(docs, queries.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and place the remaining texts into training sequences."""
    return packing.pack(docs, queries.byte_pair_vocabulary())


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_copy),
    ("decontamination", drop_benchmark_texts),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
