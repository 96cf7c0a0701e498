"""Streams across restarts, re-landing, documents and approximate quantiles."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from cropcost.plans import farm, ingest, reference_sql, streams
from tests.compare import assert_same_rows, duckdb_for, sf_dir


def _split_table(spark, data_dir, name, parts):
    """Copy a table into a new folder as a folder-table of ``parts`` files,
    written one at a time; returns (folder, writer of the next part)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=7)
    target = os.path.join(folder, f"{name}.parquet")

    def write(i):
        pieces[i].coalesce(1).write.mode("append").parquet(target)

    return folder, write


def test_quote_stream_counts_each_row_once(spark):
    data = sf_dir("0.01")
    folder, write = _split_table(spark, data, "price_quotes", 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    write(0)
    streams.price_quote_stream_dedup(spark, folder, root, ckpt)
    write(1)
    result = streams.price_quote_stream_dedup(spark, folder, root, ckpt)
    expected = duckdb_for(data).execute(reference_sql("price_quote_stream_dedup")).df()
    assert_same_rows(result, expected)


def test_survey_stream_matches_batch_average(spark):
    data = sf_dir("0.01")
    folder, write = _split_table(spark, data, "survey_records", 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    write(0)
    streams.survey_stream_ingest(spark, folder, root, ckpt)
    write(1)
    result = streams.survey_stream_ingest(spark, folder, root, ckpt)
    expected = duckdb_for(data).execute(reference_sql("survey_price_averages")).df()
    assert_same_rows(result, expected)


def test_authority_import_replaces_on_rerun(spark, tmp_path):
    data = sf_dir("0.01")
    out = str(tmp_path / "landed")
    first = {(r.table_name, r.filename): r.rows for r in ingest.authority_import(spark, data, out_dir=out).collect()}
    again = {(r.table_name, r.filename): r.rows for r in ingest.authority_import(spark, data, out_dir=out).collect()}
    assert first == again
    landed = spark.read.parquet(os.path.join(out, "farm_sites")).count()
    assert landed == spark.read.parquet(os.path.join(data, "farm_sites.parquet")).where("source_file like '%/%'").count()
    # Re-landing one authority replaces only its partition.
    one = sorted({k[1].split("/")[0] for k in first if k[0] == "farm_sites"})[0]
    ingest.authority_import(spark, data, authorities=[one], out_dir=out)
    assert spark.read.parquet(os.path.join(out, "farm_sites")).count() == landed


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= tol


def test_price_quantiles_within_rank_error(spark):
    data = sf_dir("0.01")
    rows = farm.price_quantiles(spark, data).collect()
    con = duckdb_for(data)
    q = con.execute(
        "WITH l AS (SELECT DISTINCT filename, location, year FROM file_manifest WHERE type = 'prices') "
        "SELECT q.material, q.unit, coalesce(q.location, l.location) AS location, "
        "CAST(coalesce(q.year, l.year) AS INTEGER) AS year, q.price "
        "FROM price_quotes q JOIN l ON q.source_file = l.filename WHERE q.price IS NOT NULL"
    ).df()
    groups = {}
    for rec in q.itertuples(index=False):
        key = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in rec[:4])
        groups.setdefault(key, []).append(rec[4])
    assert len(rows) == len(groups)
    for r in rows:
        key = (r.material, r.unit, r.location, r.year)
        vals = groups[key]
        assert r.quotes == len(vals)
        for got, qq in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            assert _rank_ok(vals, got, qq), (key, got, qq)
