"""Keyed Parquet tables that batches are merged into.

Rows are dealt out to a fixed number of buckets by their key. A merge rewrites
only the buckets that its updates fall into. Each bucket has two slots, and a
merge writes to the one that the version before doesn't use. A small manifest
per version says which slot holds each bucket:

    <root>/manifest/version=<n>/        bucket, slot, and the table's schema
    <root>/rows/slot=<0 or 1>/bucket=<b>/

A version becomes visible with its manifest. A merge that fails leaves the
previous version as it was, and replaying a merge gives the same version.
The two latest versions can be read; older ones are overwritten as buckets
change, so the table never takes more than twice its size.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcost.config import cut_lineage

BUCKETS = 64
_MANIFEST = "bucket int, slot int, schema string"
#: The manifest row that holds the schema; its slot is the number of buckets.
_TABLE = -1


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MANIFEST + ", version int").parquet(f"{root}/manifest")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest version of the table at ``root``, or None when there is none."""
    manifest = _manifest(spark, root)
    return None if manifest is None else manifest.select(F.max("version")).first()[0]


def _places(spark: SparkSession, root: str, version: int) -> tuple[dict[int, int], T.StructType, int]:
    """The slot of each bucket, the schema and the number of buckets of one version."""
    manifest = _manifest(spark, root)
    rows = [] if manifest is None else manifest.where(F.col("version") == version).collect()  # one row per bucket
    if not rows:
        raise RuntimeError(f"version {version} of {root} is gone; merging without it would lose its rows")
    table = next(r for r in rows if r["bucket"] == _TABLE)
    slots = {r["bucket"]: r["slot"] for r in rows if r["bucket"] != _TABLE}
    return slots, T.StructType.fromJson(json.loads(table["schema"])), table["slot"]


def _read(spark: SparkSession, root: str, slots: dict[int, int], schema: T.StructType) -> DataFrame:
    """Rows of the given buckets; the condition on the folders keeps all others unread."""
    if not slots:
        return spark.createDataFrame([], schema)
    by_slot = [(F.col("slot") == s) & F.col("bucket").isin([b for b, own in slots.items() if own == s]) for s in set(slots.values())]
    condition = by_slot[0] if len(by_slot) == 1 else by_slot[0] | by_slot[1]
    rows = spark.read.schema(T.StructType([*schema.fields, *T.StructType.fromDDL("slot int, bucket int").fields])).parquet(f"{root}/rows")
    return rows.where(condition).select(*schema.names)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    slots, schema, _ = _places(spark, root, version)
    return _read(spark, root, slots, schema)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    version = latest_version(spark, root)
    return None if version is None else read_version(spark, root, version)


def merge_into(
    spark: SparkSession, root: str, updates: DataFrame, reduce, keys, version: int | None = None, buckets: int = BUCKETS
) -> int:
    """Merge ``updates`` into the table: new = reduce(current and updates); returns the new version.

    ``reduce`` keeps one or more rows for each value of ``keys`` and sees all
    rows of a key together. It must be idempotent and order-insensitive (a max,
    a min, or a sum over partials that are themselves keyed by their origin),
    so that applying the same updates twice, or in any split, gives the same
    table. With ``version`` given, the base is ``version - 1`` (stream
    replays), and a missing base is an error. ``buckets`` counts for new tables.
    """
    base = latest_version(spark, root) if version is None else (version - 1 or None)
    target = version or (base or 0) + 1
    slots, schema = {}, updates.schema
    if base is not None:
        slots, schema, buckets = _places(spark, root, base)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    new = cut_lineage(updates.withColumn("bucket", bucket))
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most one row per bucket
    if touched:
        current = _read(spark, root, {b: slots[b] for b in touched if b in slots}, schema)
        merged = reduce(current.unionByName(new.drop("bucket")))
        free = {b: 1 - slots.get(b, 1) for b in touched}
        first = [b for b in touched if free[b] == 0]
        placed = merged.withColumn("bucket", bucket).withColumn("slot", F.when(F.col("bucket").isin(first), 0).otherwise(1))
        # Large buckets are split over several tasks, small ones share one.
        placed.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "slot", "bucket"
        ).parquet(f"{root}/rows")
        slots = slots | free
    rows = [(_TABLE, buckets, schema.json(), target), *((b, s, None, target) for b, s in sorted(slots.items()))]
    spark.createDataFrame(rows, _MANIFEST + ", version int").coalesce(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(f"{root}/manifest")
    return target
