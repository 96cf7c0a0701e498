"""Units of measure: definitions, and the unit jobs on small tables."""

import math

import pytest

from cropcost.functions import units
from cropcost.plans import farm
from tests.tables import write_tables

OPS, SHARED = "aa/f1/operations.csv", "aa/materials.csv"


def test_definitions_are_closed():
    atoms = units.atoms()
    assert len(atoms) == 315 and sum(a.factor is None for a in atoms.values()) == 19
    for name, factor, dims in (
        ("[acr_us]", 4046.872609874, {"m": 2}),
        ("[psi]", 6894757.293168, {"g": 1, "m": -1, "s": -2}),
        ("[lb_tr]", 373.2417216, {"g": 1}),
        ("[bu_br]", 0.03636872, {"m": 3}),
        ("lm", 1, {"cd": 1, "rad": 2}),
        ("mo_g", 365.2425 * 86400 / 12, {"s": 1}),
        ("[HPF]", 1, {}),
        ("bale", 1, {"bale": 1}),
        ("thou", 1000, {}),
    ):
        assert atoms[name].dims == dims and math.isclose(atoms[name].factor, factor, rel_tol=1e-9), name
    assert all(set(a.dims or ()) <= {*units.BASE_ATOMS, "us$", "bag", "bale", "box", "hive", "unit"} for a in atoms.values())


def test_definitions_that_lead_back_to_themselves_are_refused():
    with pytest.raises(ValueError, match="x -> y -> x"):
        units.close_definitions(units.read_definitions("x = 2 y\ny = 3 x"))
    with pytest.raises(ValueError, match="no unit: nothing"):
        units.close_definitions(units.read_definitions("x = 2 nothing"))


@pytest.fixture(scope="module")
def unit_dir(spark):
    line = lambda amount, unit, material="Pump": (OPS, "irrigate", material, amount, unit, None)
    return write_tables(spark, {
        "farm_sites": [(1, "aa", "f1", "06113", "CORN", "10", "[acr_us]", "aa/farms.csv")],
        "operation_lines": [
            line(3.0, "[psi]"), line(2.0, "[gal_us]", "Diesel"), line(1.0, "[gall]", "Diesel"), line(4.0, None, "Diesel"),
            line(5.0, "h", "Diesel"), line(None, "[qt_us]", "Diesel"), line(1.0, "Cel"), line(1.0, "(m)"), line(7.0, "hr"),
        ],
        "material_catalog": [("Diesel", "aa", "[foz_us]", "fuel", None, SHARED), ("Pump", "aa", "h", "equipment", None, SHARED)],
        "price_quotes": [
            (1, "aa/p.csv", "Diesel", None, None, 2.0, "us$/[gal_us]", None), (2, "aa/p.csv", "Diesel", None, None, 2.0, "us$/h", None),
            (3, "aa/p.csv", "Pump", None, None, 2.0, "us$/what", None), (4, "bb/p.csv", "Pump", None, None, 2.0, "us$/d", None),
        ],
        "material_requirements": [("Pump", "Water", 1.0, "/100.km-2.{wet}", "aa", "aa/r.csv"), ("Pump", "Dust", 1.0, "kg{dry}", "aa", "aa/r.csv"), ("Pump", "Air", 1.0, "", "aa", "aa/r.csv")],
    })


def test_unit_terms(spark, unit_dir):
    found = {}
    for r in farm.unit_terms_job(spark, unit_dir).orderBy("position").collect():
        found.setdefault((r.unit, r.status), []).append((r.factor, r.atom, r.exponent))
    assert found[("us$/[gal_us]", "ok")] == [(1.0, "us$", 1), (1.0, "[gal_us]", -1)]
    assert found[("", "ok")] == [(1.0, None, 0)]
    assert found[("[gall]", "unknown")] == [(1.0, None, 0)]
    assert found[("(m)", "unsupported")] == [(1.0, None, 0)]
    assert found[("Cel", "ok")] == [(1.0, "Cel", 1)]


def test_unit_closure_counts_uses(spark, unit_dir):
    rows = {r.atom: r for r in farm.unit_closure(spark, unit_dir).collect()}
    assert len(rows) == 315
    # us$/[gal_us], us$/h, us$/d; 'us$/what' is no unit
    assert (rows["us$"].uses, rows["h"].uses, rows["[gal_us]"].uses, rows["m"].uses, rows["g"].uses, rows["Cel"].uses) == (3, 2, 2, 1, 0, 1)
    assert rows["Cel"].factor is None and rows["Cel"].dims is None and rows["Cel"].metric


def test_unit_canonicalize(spark, unit_dir):
    rows = {r.unit: r for r in farm.unit_canonicalize(spark, unit_dir).collect()}
    assert rows["hr"].factor == 3600 and rows["hr"].dims == {"s": 1}
    assert rows["[gall]"].status == "unknown" and rows["[gall]"].factor is None
    assert rows["Cel"].factor is None and rows["Cel"].dims is None
    assert rows[""].factor == 1 and rows[""].dims == {}
    assert rows["/100.km-2.{wet}"].factor == pytest.approx(1e-8) and rows["/100.km-2.{wet}"].dims == {"m": -2}
    assert rows["kg{dry}"].status == "unknown"


def test_unit_conformance(spark, unit_dir):
    found = {(r.unit_a, r.unit_b): r.conformant for r in farm.unit_conformance(spark, unit_dir).collect()}
    assert found == {("[foz_us]", "[gal_us]"): True, ("[foz_us]", "h"): False, ("h", "what"): None}


def test_unit_convert(spark, unit_dir):
    found = {(r.material, r.unit): (r.converted, r.status) for r in farm.unit_convert(spark, unit_dir).collect()}
    assert found[("Diesel", "[gal_us]")] == (pytest.approx(256), "ok")
    assert found[("Diesel", "[gall]")] == (None, "unknown")
    assert found[("Diesel", None)] == (None, "null_unit")
    assert found[("Diesel", "h")] == (None, "nonconformant")
    assert found[("Diesel", "[qt_us]")] == (None, "ok")
    assert found[("Pump", "hr")] == (pytest.approx(7), "ok")
