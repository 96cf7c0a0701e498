"""Keyed tables: merges touch few files, replays change nothing, and empty inputs give empty tables."""

import os

import pytest
from pyspark.sql import functions as F
from cropcost.sources import store


def latest(rows):
    return rows.groupBy("k").agg(F.max(F.struct("at", "v")).alias("w")).select("k", "w.at", "w.v")


def frame(spark, rows):
    return spark.createDataFrame(rows, "k bigint, at int, v string")


def contents(spark, root, version=None):
    table = store.read_latest(spark, root) if version is None else store.read_version(spark, root, version)
    return {r.k: (r["at"], r.v) for r in table.collect()}


def files(root):
    return {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for folder, _, names in os.walk(f"{root}/rows") for n in names if n.startswith("part-")}


def test_merges_rewrite_touched_buckets_only(spark, tmp_path):
    root = str(tmp_path / "t")
    assert store.merge_into(spark, root, frame(spark, [(i, 1, "a") for i in range(500)] + [(None, 1, "n")]), latest, ["k"], buckets=16) == 1
    before = files(root)
    assert store.merge_into(spark, root, frame(spark, [(7, 2, "b"), (8, 0, "late"), (900, 1, "new")]), latest, ["k"]) == 2
    after = files(root)
    assert len(after.keys() - before.keys()) <= 3 and before.items() <= after.items()
    want = {i: (1, "a") for i in range(500)} | {None: (1, "n")}
    assert contents(spark, root, 1) == want
    want |= {7: (2, "b"), 900: (1, "new")}
    assert contents(spark, root) == want
    # The same batch again, as after a restart.
    assert store.merge_into(spark, root, frame(spark, [(7, 2, "b"), (8, 0, "late"), (900, 1, "new")]), latest, ["k"], version=2) == 2
    assert contents(spark, root) == want
    for version in range(3, 7):
        store.merge_into(spark, root, frame(spark, [(7, version, "c")]), latest, ["k"])
    assert contents(spark, root) == want | {7: (6, "c")}
    assert len(files(root)) <= 2 * len(before)


def test_a_merge_without_its_base_version_fails(spark, tmp_path):
    root = str(tmp_path / "t")
    with pytest.raises(RuntimeError, match="version 1 of .* is gone"):
        store.merge_into(spark, root, frame(spark, [(1, 1, "a")]), latest, ["k"], version=2)
    store.merge_into(spark, root, frame(spark, [(1, 1, "a")]), latest, ["k"])
    with pytest.raises(RuntimeError, match="version 3 of .* is gone"):
        store.merge_into(spark, root, frame(spark, [(2, 1, "a")]), latest, ["k"], version=4)
    assert contents(spark, root) == {1: (1, "a")}
