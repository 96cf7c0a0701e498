"""Renames composed into one mapping, and suggestions for misspelt names, against plain-Python versions."""

import itertools
import random
from collections import Counter

from cropcost.operators import edits, suggestions
from cropcost.plans import regional
from tests.tables import write_tables


def one_by_one(rows, catalog, changes):
    for kind, old, new in changes:
        if old == new:
            continue
        at = 1 if "unit" in kind else 0
        rows = [tuple(new if k == at and v == old else v for k, v in enumerate(r)) for r in rows]
        if "material" in kind:
            if kind.startswith("add"):
                catalog = catalog + [(new, c) for m, c in catalog if m == old]
            catalog = [r for r in catalog if r[0] != old]
    return Counter(rows), Counter(catalog)


def test_long_edit_lists_equal_edits_applied_one_by_one(spark):
    draw = random.Random(6)
    names = [f"n{i}" for i in range(60)]
    rows = [(draw.choice([*names, None]), draw.choice([*names, None])) for _ in range(300)]
    catalog = [(draw.choice([*names, None]), str(i)) for i in range(120)]
    changes = [(draw.choice(edits.EDIT_KINDS), draw.choice(names), draw.choice(names)) for _ in range(400)]
    for some in (changes[:5], changes[:40], changes):
        lines = spark.createDataFrame(rows, "material string, unit string")
        listed = spark.createDataFrame(catalog, "material string, class string")
        got, quotes, kept = edits.apply_edits(lines, lines, listed, some)
        want = one_by_one(rows, catalog, some)
        assert (Counter(map(tuple, got.collect())), Counter(map(tuple, kept.collect()))) == want
        assert Counter(map(tuple, quotes.collect())) == want[0]
    many = [("replace_unit", f"u{i}", f"u{i + 1}") for i in range(10_000)]
    one = spark.createDataFrame([("m", "u0")], "material string, unit string")
    assert edits.apply_edits(one, one, one, many)[0].first()["unit"] == "u10000"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_names(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abE é") for _ in range(draw.randint(0, 5)))
    unknown, known = sorted({word() for _ in range(80)}), sorted({word() for _ in range(60)})
    rows = {name: draw.randint(1, 3) for name in known}
    asked = spark.createDataFrame([(k, n, 1) for k in "xy" for n in unknown], "kind string, name string, uses bigint")
    given = spark.createDataFrame([("x", n, rows[n]) for n in known], "kind string, name string, rows bigint")
    for greatest in (1, 2):
        want = {("y", n, None, None, False) for n in unknown}
        for name in unknown:
            found = {k: distance(name.strip(" ").lower(), k.strip(" ").lower()) for k in known}
            least = min(found.values())
            near = [k for k, d in found.items() if d == least <= greatest]
            best = min(near, key=lambda k: (-rows[k], k.encode()), default=None)
            want |= {("x", name, k, least, k == best) for k in near} or {("x", name, None, None, False)}
        got = suggestions.suggest_names(asked, given, greatest).drop("uses").collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_suggested_names_become_edits(spark, tmp_path):
    folder = write_tables(spark, {
        "crop_budget_lines": [
            ("u/s/CA-Corn.csv", m, "CA", None, None, "CORN", u, 1.0) for m, u in (("Tralex 4L", "[gal_us"), ("Trelex 4L", "[gal_us]"), ("Nothing", None))
        ],
        "material_catalog": [("Trelex 4L", "u", "[gal_us]", None, None, "u/materials.csv")],
    })
    out = str(tmp_path / "edits")
    found = {(r.kind, r.name): (r.uses, r.suggestion, r.distance, r.best) for r in regional.name_suggestions(spark, folder, out_dir=out).collect()}
    assert found == {
        ("material", "Tralex 4L"): (1, "Trelex 4L", 1, True), ("material", "Nothing"): (1, None, None, False),
        ("unit", "[gal_us"): (1, "[gal_us]", 1, True), ("crop", "CORN"): (3, None, None, False),
    }
    listed = regional.read_edits(spark, out)
    edited = regional.vocabulary_edit_batch(spark, folder, listed, str(tmp_path / "edited")).collect()
    assert sorted((r.material, r.unit or "") for r in edited) == [("Nothing", ""), ("Trelex 4L", "[gal_us]"), ("Trelex 4L", "[gal_us]")]
