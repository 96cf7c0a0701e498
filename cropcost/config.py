"""Session-level settings shared by the jobs: where results and checkpoints go.

Jobs that publish tables write below an output root. It is read from the
session setting ``spark.cropcost.output.root``, or ``cropcost.output.root``; when that is unset, the SQL
warehouse directory of the session is used, which on a cluster is shared
storage. Checkpoints go to the folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_KEY = "spark.cropcost.output.root"
#: Works in a session builder, but not with --conf, which only passes on names in "spark.".
SHORT_OUTPUT_ROOT_KEY = "cropcost.output.root"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_KEY, None) or spark.conf.get(SHORT_OUTPUT_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cropcost"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, made known to the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    return a scan of it.

    Used for intermediates that several branches read and for the levels of
    graph walks: one job writes the rows, later plans start from the written
    files (with column pruning and filter pushdown), and a lost executor
    recomputes nothing before that point.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/cropcost-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def streaming_checkpoint(spark: SparkSession, name: str) -> str:
    """A per-job folder for streaming progress under the shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/cropcost-streams/{name}"


def dataset_tag(data_dir: str) -> str:
    """A short stable tag of an input folder, so that persistent tables and
    stream checkpoints of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
