"""Farm costing on a small invented farm, checked against hand-worked values."""

import datetime as dt

import pytest

from cropcost.plans import farm, regional
from tests.tables import state_row, survey_row, write_tables

TS = dt.datetime(2009, 1, 5, 8, 0, 0)
OPS = "aa/f1/operations.csv"
SCHED = "aa/f1/schedule.csv"
REQ = "aa/material_requirements.csv"


@pytest.fixture(scope="module")
def farm_dir(spark):
    # An invented farm, catalog and price file, made up for the test.
    return write_tables(
        spark,
        {
            "farm_sites": [
                # Location lost its leading zero; the key is listed twice, the
                # smaller id wins.
                (1, "aa", "f1", "6113", "tomatoes ", "140", "[acr_us]", "aa/farms.csv"),
                (9, "aa", "f1", "06113", "CORN", "999", "[acr_us]", "aa/farms.csv"),
                (2, "aa", "f2", "06", None, "1,200", "[acr_us]", "aa/farms.csv"),
            ],
            "operation_lines": [
                (OPS, "disc", "Tractor 70hp", 20.0, "h", ""),
                (OPS, "hoe", "Hand hoeing", 140.0, "[acr_us]", None),
                (OPS, "hoe", "Mystery", None, "hr", None),
                ("aa/unlisted/operations.csv", "disc", "Tractor 70hp", 5.0, "h", None),
            ],
            "material_requirements": [
                ("Tractor 70hp", "Diesel", 13.2, "[gal_us]/h", "aa", REQ),
                ("Tractor 70hp", "Labor--Tractor 70hp", 1.0, "h/h", "aa", REQ),
                ("Tractor 70hp", "Labor--Tractor 70hp", 1.0, "h/h", "aa", REQ),
                ("Hand hoeing", "Hand labor", 192.0, "h/100.[acr_us]", "aa", REQ),
                ("Pump", "Water", 2.0, "[acr_us]/h", "aa", REQ),
                ("Water", "Pump", 0.5, "h/[acr_us]", "aa", REQ),
            ],
            "material_catalog": [
                ("Tractor 70hp", "aa", "h", "equipment", "a tractor", "aa/materials.csv"),
                ("Tractor 70hp", None, None, "machinery", None, "materials.csv"),
                ("Diesel", None, None, "fuel", None, "materials.csv"),
                ("Labor--Tractor 70hp", "aa", "h", "labor", None, "aa/materials.csv"),
                ("Hand labor", "aa", "h", "labor", None, "aa/materials.csv"),
            ],
            "file_manifest": [
                ("aa/prices.csv", "prices", "US", 2009, None, "aa", "aa/price_lists.csv"),
                ("aa/prices-ca.csv", "prices", "CA", 2010, None, "aa", "aa/price_lists.csv"),
            ],
            "price_quotes": [
                (1, "aa/prices.csv", "Tractor 70hp", None, None, 70.0, "us$/h", TS),
                (2, "aa/prices.csv", "Diesel", None, None, 2.81, "us$/[gal_us]", TS),
                (3, "aa/prices.csv", "Labor--Tractor 70hp", None, None, 30.0, "us$/h", TS),
                (4, "aa/prices.csv", "Labor--Tractor 70hp", None, None, 40.0, "us$/h", TS),
                (5, "aa/prices.csv", "Hand labor", None, None, 17.0, "us$/h", TS),
                # A later state price must not win: its year is after the budget year.
                (6, "aa/prices-ca.csv", "Diesel", None, None, 9.99, "us$/[gal_us]", TS),
            ],
            "schedule_entries": [
                (SCHED, dt.date(2009, 3, 10), "1 mon", "disc", None, None),
                (SCHED, dt.date(2009, 4, 2), "2 mons", "hoe", None, None),
                (SCHED, dt.date(2009, 9, 1), "1 mon", "harvest", 30.0, "[ston_us]"),
            ],
            "survey_records": [
                survey_row(year="2009", commodity_desc="TOMATOES", statisticcat_desc="PRICE RECEIVED",
                           unit_desc="$ / TON", agg_level_desc="STATE", state_fips_code="06", value="75.50"),
            ],
            "state_profiles": [state_row("California", "6", "CA")],
        },
    )


def test_explode_requirements(spark, farm_dir):
    rows = farm.explode_requirements(spark, farm_dir).collect()
    got = {(r.operation, r.material, r.depth): (r.amount, r.unit) for r in rows}
    assert got[("disc", "Tractor 70hp", 0)] == (20.0, "h")
    assert got[("disc", "Diesel", 1)][0] == pytest.approx(264.0)
    assert got[("disc", "Diesel", 1)][1] == "[gal_us]"
    assert got[("disc", "Labor--Tractor 70hp", 1)] == (pytest.approx(20.0), "h")
    assert got[("hoe", "Hand labor", 1)][0] == pytest.approx(268.8)
    # The unlisted folder contributes nothing, repeated edges count once.
    assert len([r for r in rows if r.material == "Labor--Tractor 70hp"]) == 1
    assert all(r.farm == "aa/f1" for r in rows)


def test_operation_cost(spark, farm_dir):
    rows = {(r.operation, r["class"]): r for r in farm.operation_cost(spark, farm_dir).collect()}
    disc = rows[("disc", None)]
    assert disc.cost == pytest.approx(1400 + 741.84 + 700)
    assert disc.cost_per_size == pytest.approx(2841.84 / 140)
    assert disc.priced_lines == 3 and disc.unpriced_lines == 0
    assert rows[("disc", "equipment")].cost == pytest.approx(1400)
    assert rows[("disc", "fuel")].cost == pytest.approx(741.84)
    hoe = rows[("hoe", None)]
    assert hoe.cost == pytest.approx(4569.60)
    assert hoe.unpriced_lines == 2
    assert rows[("hoe", "unclassified")].cost == 0.0


def test_resolve_prices_prefers_place_then_year(spark, farm_dir):
    rows = {r.material: r for r in farm.resolve_prices(spark, farm_dir).collect()}
    assert rows["Diesel"].price == pytest.approx(2.81)
    assert rows["Diesel"].location == "US"
    assert rows["Labor--Tractor 70hp"].price == pytest.approx(35.0)
    assert rows["Labor--Tractor 70hp"].quotes == 2


def test_cost_timeline_spreads_and_accumulates(spark, farm_dir):
    rows = sorted(farm.cost_timeline(spark, farm_dir).collect(), key=lambda r: r.month)
    assert [r.month for r in rows] == [dt.date(2009, 3, 1), dt.date(2009, 4, 1), dt.date(2009, 5, 1)]
    assert [round(r.cost, 2) for r in rows] == [2841.84, 2284.8, 2284.8]
    assert rows[-1].cumulative_cost == pytest.approx(2841.84 + 4569.60)


def test_net_return(spark, farm_dir):
    rows = {r.farm: r for r in farm.net_return(spark, farm_dir).collect()}
    f1 = rows["aa/f1"]
    assert f1.revenue == pytest.approx(30 * 140 * 75.50)
    assert f1.net_return == pytest.approx(30 * 140 * 75.50 - 2841.84 - 4569.60)
    assert (f1.yield_rows, f1.priced_yield_rows) == (1, 1)
    assert rows["aa/f2"].revenue is None


def test_geography_enrich_pads_codes(spark, farm_dir):
    rows = {r.farm_id: r for r in farm.geography_enrich(spark, farm_dir).collect()}
    assert (rows[1].fips, rows[1].state_fips, rows[1].state_abbr) == ("06113", "06", "CA")
    assert (rows[2].fips, rows[2].adc) == ("06", None)


def test_requirement_cycles(spark, farm_dir):
    rows = {(r.authority, r.material): r.cycle_length for r in farm.requirement_cycles(spark, farm_dir).collect()}
    assert rows == {("aa", "Pump"): 2, ("aa", "Water"): 2}


def test_unit_convert(spark):
    folder = write_tables(
        spark,
        {
            "farm_sites": [(1, "bb", "g", "01001", "X", "1", "[acr_us]", "bb/farms.csv")],
            "operation_lines": [
                ("bb/g/operations.csv", "o", "Oil", 1.0, "[gal_us]", None),
                ("bb/g/operations.csv", "o", "Hay", 1.0, "[ston_av]", None),
                ("bb/g/operations.csv", "o", "Hay", 2.0, "[bu_us]", None),
                ("bb/g/operations.csv", "o", "Hay", 2.0, None, None),
                ("bb/g/operations.csv", "o", "Hay", 2.0, "Hr", None),
            ],
            "material_catalog": [
                ("Oil", "bb", "[foz_us]", "fuel", None, "bb/materials.csv"),
                ("Hay", "bb", "kg", "feed", None, "bb/materials.csv"),
            ],
        },
    )
    rows = [(r.material, r.unit, r.converted, r.status) for r in farm.unit_convert(spark, folder).collect()]
    got = {(m, u): (c, s) for m, u, c, s in rows}
    assert got[("Oil", "[gal_us]")][0] == pytest.approx(128.0)
    assert got[("Hay", "[ston_av]")][0] == pytest.approx(907.18474)
    assert got[("Hay", "[bu_us]")] == (None, "nonconformant")
    assert got[("Hay", None)] == (None, "null_unit")
    assert got[("Hay", "Hr")] == (None, "unknown")


def test_crop_cost_worked_budget(spark):
    f = "rr/s1/OR-Blueberries.csv"
    p = "rr/r1/OR-prices.csv"
    folder = write_tables(
        spark,
        {
            "crop_budget_lines": [
                (f, "Plants", "OR", "plant", None, None, "each", 13.0),
                (f, "Fertilizer", "OR", "grow", None, None, "[lb_av]", 16200.0),
                (f, "Bees", "OR", "grow", None, None, "[acr_in_us]", 100.0),
                (f, "Supplies", "OR", "grow", None, None, None, 3.67),
                (f, "oes452091", "OR", "grow", None, None, "h", 5.0),
                (f, "oes452092", "OR", "grow", None, None, "h", 7.0),
                (f, "Hand labor", "OR", "grow", None, None, "[acr_us]", 4.0),
                (f, "Oil", "OR", "grow", None, None, "[qt_us]", 8.0),
            ],
            "price_quotes": [
                (1, p, "Plants", "OR", 2009, 2.5, "each", TS),
                (2, p, "Fertilizer", "OR", 2009, 0.70, "[lb_av]", TS),
                (3, p, "Fertilizer", "OR", 2009, 0.78, "[lb_av]", TS),
                (4, p, "Fertilizer", "OR", 2005, 9.99, "[lb_av]", TS),
                (5, p, "Bees", "OR", 2009, 19.0, "[acr_in_us]", TS),
                (6, p, "Supplies", "OR", 2009, 90.0, None, TS),
                (7, p, "Hand labor", "OR", 2009, 12.0, "h", TS),
                (8, p, "Oil", "OR", 2009, 10.0, "[gal_us]", TS),
                (9, p, "Plants", "OR", 2012, 99.0, "each", TS),
            ],
            "file_manifest": [(f, "production", "OR", 2010, "BLUEBERRIES", "rr", "rr/s1/files.csv")],
        },
    )
    row = regional.crop_cost(spark, folder).collect()[0]
    assert row.commodity == "BLUEBERRIES"
    assert row.cost == pytest.approx(13 * 2.5 + 16200 * 0.74 + 100 * 19 + 3.67 * 90 + 8 * 10 / 4)
    assert (row.priced_lines, row.unpriced_lines, row.mismatched_lines) == (5, 0, 1)
    kept = regional.crop_cost(spark, folder, keep_occupation_codes=True).collect()[0]
    assert (kept.priced_lines, kept.unpriced_lines, kept.mismatched_lines) == (5, 2, 1)
