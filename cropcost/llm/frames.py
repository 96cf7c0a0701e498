"""Small helpers for DataFrames of texts that the operators of this package share."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcost.llm import textscan


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the Python workers, which need not have it installed."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = Path(__file__).parent.parent
    path = os.path.join(tempfile.mkdtemp(), f"{package.name}-{app}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in package.rglob("*.py"):
            archive.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(path)
    _shipped.add(app)


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str
) -> DataFrame:
    """``df.mapInArrow`` with functions of this package."""
    ship_code(df.sparkSession)
    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def add_by_texts(
    df: DataFrame,
    text: str,
    name: str,
    kind: T.DataType,
    make: Callable[[pa.RecordBatch], pa.Array],
    chunk_bytes: int = textscan.CHUNK_BYTES,
) -> DataFrame:
    """Append column ``name``, which ``make`` computes for record batches of about a megabyte of text each.

    Rows and all other columns pass through unchanged, in place, without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.chunks(batches, text, chunk_bytes):
            yield pa.RecordBatch.from_arrays([*batch.columns, make(batch)], [*batch.schema.names, name])

    return map_batches(df, run, T.StructType([*df.schema.fields, T.StructField(name, kind)]))


def total_bytes(df: DataFrame, text: str) -> int:
    return df.agg(F.sum(F.octet_length(text)).alias("bytes")).first()["bytes"] or 0


def flag_members(df: DataFrame, column: str, members: DataFrame, flag: str) -> DataFrame:
    """Append ``flag``, which is true for all rows whose ``column`` occurs in the only column of ``members``.

    It may be true for a few others too, more so the more members there are.
    They are kept as 16 million bits by hash, so what is broadcast has a fixed
    size, and ``df`` isn't shuffled.
    """
    def place(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 46)

    def bit(value: Column) -> Column:
        return F.xxhash64(value).bitwiseAND(F.lit(63)).cast("int")

    word, bits = free_name(df, "word"), free_name(df, "bits")
    member = F.col(members.columns[0])
    set_bits = members.select(place(member).alias(word), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(member)).alias(bits))
    set_bits = set_bits.groupBy(word).agg(F.bit_or(bits).alias(bits))
    found = df.withColumn(word, place(F.col(column))).join(F.broadcast(set_bits), word, "left")
    return found.withColumn(flag, F.coalesce(F.getbit(bits, bit(F.col(column))) == 1, F.lit(False))).drop(word, bits)
