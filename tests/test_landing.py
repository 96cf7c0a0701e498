"""Landing and merging must never lose rows that they are not asked to replace."""

import datetime as dt

import pytest

from cropcost.plans import ingest as jobs
from cropcost.sources import ingest
from tests.tables import write_tables


@pytest.fixture(scope="module")
def tree(spark):
    at = dt.datetime(2010, 1, 1)

    def quote(number, file):
        return (number, file, "Seed", None, None, 1.0, "us$/each", at)

    return write_tables(
        spark,
        {
            "farm_sites": [(1, "aa", "f1", "06001", "CORN", "80", "acre", "aa/farms.csv"),
                           (2, "bb", "f2", "06001", "CORN", "80", "acre", "bb/farms.csv")],
            "file_manifest": [("bb/p1.csv", "prices", "US", 2010, None, "aa", "aa/price_lists.csv"),
                              ("bb/p2.csv", "prices", "US", 2010, None, "bb", "bb/price_lists.csv")],
            "price_quotes": [quote(1, "bb/p1.csv"), quote(2, "bb/p2.csv"), quote(3, "bb/p2.csv")],
        },
    )


def report(spark, tree, out, authorities):
    return {(r.table_name, r.filename): r.rows for r in jobs.authority_import(spark, tree, authorities, out).collect()}


def test_landing_one_authority_keeps_the_others(spark, tree, tmp_path):
    out = str(tmp_path / "landed")
    everything = report(spark, tree, out, None)
    assert everything[("price_quotes", "bb/p1.csv")] == 1 and everything[("price_quotes", "bb/p2.csv")] == 2
    assert report(spark, tree, out, ["aa"]) == {
        ("farm_sites", "aa/farms.csv"): 1, ("file_manifest", "aa/price_lists.csv"): 1, ("price_quotes", "bb/p1.csv"): 1,
    }
    quotes = spark.read.parquet(f"{out}/price_quotes").where("provenance is not null")
    assert sorted(r.quote_id for r in quotes.collect()) == [1, 2, 3]


def test_an_unknown_authority_lands_nothing(spark, tree, tmp_path):
    assert report(spark, tree, str(tmp_path / "landed"), ["zz"]) == {}


def test_rows_that_are_gone_are_replaced(spark, tmp_path):
    out, chosen = str(tmp_path / "t"), spark.createDataFrame([("aa",)], "authority string")
    table = spark.createDataFrame([("x", "f", "aa"), ("y", "g", "bb")], "v string, provenance string, land_authority string")
    ingest.write_landed({"t": table}, out, chosen)
    ingest.write_landed({"t": table.where("v = 'none'")}, out, chosen)
    assert [r.v for r in ingest.read_landed(table, out, "t").collect()] == ["y"]
