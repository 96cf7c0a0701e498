"""Vocabulary edits, regional differences, exports and irrigation depths."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cropcost.functions.units import unit_dimension
from cropcost.operators import edits, geography
from cropcost.plans import regional
from tests.compare import sf_dir
from tests.tables import write_tables


def test_edits_apply_in_order_and_keep_collisions(spark):
    lines = spark.createDataFrame(
        [("f", "Diesel ", "OR", "gal", 1.0), ("f", "Diesel", "OR", "[gal_us]", 2.0), ("f", None, "OR", None, 3.0)],
        "source_file string, material string, location string, unit string, amount double",
    )
    quotes = spark.createDataFrame([("Diesel ", "gal", 2.5)], "material string, unit string, price double")
    catalog = spark.createDataFrame(
        [("Diesel ", "fuel", "fuel, trailing blank"), ("Seed", "seed", None)],
        "material string, class string, description string",
    )
    steps = [
        ("replace_unit", "gal", "[gal_us]"),
        ("add_replace_material", "Diesel ", "Diesel"),
        ("replace_material", "Seed", "Seed"),
    ]
    l2, q2, c2 = edits.apply_edits(lines, quotes, catalog, steps)
    assert sorted((r.material or "", r.unit or "") for r in l2.collect()) == [
        ("", ""), ("Diesel", "[gal_us]"), ("Diesel", "[gal_us]")
    ]
    assert l2.count() == lines.count()
    assert [(r.material, r.unit) for r in q2.collect()] == [("Diesel", "[gal_us]")]
    assert sorted(r.material for r in c2.collect()) == ["Diesel", "Seed"]
    with pytest.raises(ValueError):
        edits.apply_edits(lines, quotes, catalog, [("rename_everything", "a", "b")])


def test_regional_difference_effects_sum_to_gap(spark):
    data = sf_dir("0.01")
    rows = regional.regional_difference(spark, data).collect()
    assert rows
    complete = [r for r in rows if r.gap is not None]
    for r in complete:
        parts = r.yield_effect + r.market_effect - r.practice_effect - r.input_price_effect
        assert r.gap == pytest.approx(parts, rel=1e-9, abs=1e-6)


def test_catalog_export_is_sorted_and_keeps_empty_strings(spark, tmp_path):
    folder = write_tables(
        spark,
        {
            "material_catalog": [
                ("b", "aa", None, "x", "", "aa/materials.csv"),
                ("a", None, None, None, None, "materials.csv"),
                ("a", "aa", "h", "y", "two, parts", "aa/materials.csv"),
                ("a", "bb", "h", "y", "two, parts", "bb/materials.csv"),
                (None, "aa", None, "z", None, "aa/materials.csv"),
            ]
        },
    )
    rows = regional.catalog_export(spark, folder, str(tmp_path / "cat")).collect()
    assert [(r.material, r["class"], r.description) for r in rows] == [
        ("a", "y", "two, parts"), ("a", None, None), ("b", "x", ""), (None, "z", None)
    ]


def test_irrigation_depth_in_feet(spark):
    series = spark.createDataFrame([("06001", 30.48), ("06003", None)], "fips string, irrigation double")
    dim = unit_dimension(spark.createDataFrame([("cm",), ("[ft_i]",)], "unit string"))
    rows = {r.fips: r.irrigation for r in geography.irrigation_depth(series, dim).collect()}
    assert rows["06001"] == pytest.approx(1.0)
    assert rows["06003"] is None


def test_state_lookup_quarantines_or_fails(spark):
    from cropcost.operators import budget_docs

    ts = dt.datetime(2010, 1, 1)
    docs = spark.createDataFrame(
        [(1, "costs", "Oregon", None, "default", "Seed", "each", 2.0, ts),
         (2, "costs", "Calif.", None, "default", "Seed", "each", 3.0, ts)],
        "doc_id bigint, collection string, state string, crop string, budget string, item string, unit string, "
        "value double, modified_at timestamp_ntz",
    )
    states = spark.createDataFrame([("Oregon", "OR")], "state string, state_abbr string")
    rows, bad = budget_docs.state_cost_rows(budget_docs.current_documents(docs), states)
    assert [(r.doc_id, r.location) for r in rows.collect()] == [(1, "OR")]
    assert [r.doc_id for r in bad.collect()] == [2]
    strict, _ = budget_docs.state_cost_rows(budget_docs.current_documents(docs), states, strict=True)
    with pytest.raises(Exception, match="unknown state"):
        strict.collect()
