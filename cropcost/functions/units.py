"""Units of measure as a dimension table computed in Spark.

A unit string such as ``us$/[gal_us]`` or ``h/100.[acr_us]`` is read as terms
joined by '.' (multiply) or '/' (divide the next term only), left to right. A
term is an integer factor, a braced annotation (worth 1), or an optional
prefix, an atom and an optional signed exponent that applies to both.

Instead of calling a parser once per value, the distinct unit strings of a
table are parsed once with regular expressions, ``posexplode`` and joins to
the small atom and prefix tables below; the resulting dimension table is then
joined back to the facts on the unit string.

The atoms are those of the Unified Code for Units of Measure (UCUM), plus the
currency and package units that farm budgets use. ``unit_definitions.txt``
defines them by each other; here they are restated in base units.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What the standard measures everything in.
BASE_ATOMS = ("m", "s", "g", "rad", "K", "C", "cd")

# UCUM prefixes and their factors.
PREFIXES: dict[str, float] = {
    "Y": 1e24, "Z": 1e21, "E": 1e18, "P": 1e15, "T": 1e12, "G": 1e9, "M": 1e6, "k": 1e3,
    "h": 1e2, "da": 1e1, "d": 1e-1, "c": 1e-2, "m": 1e-3, "u": 1e-6, "n": 1e-9, "p": 1e-12,
    "f": 1e-15, "a": 1e-18, "z": 1e-21, "y": 1e-24,
    "Ki": 1024.0, "Mi": 1024.0**2, "Gi": 1024.0**3, "Ti": 1024.0**4,
}

# Whole-string aliases read before parsing: (unit as written, unit meant, extra factor).
# 'h/100.[acr_us]' is written as hours per 100 acres, which the grammar would
# read as hundredths of an hour-acre.
UNIT_ALIASES = (
    ("hr", "h", 1.0),
    ("[ston_us]", "[ston_av]", 1.0),
    ("h/100.[acr_us]", "h/[acr_us]", 0.01),
)

#: A term with the sign before it; what stands in square brackets belongs to an atom's name.
_TOKEN = r"[./]?(\{[^}]*\}|(?:\[[^\]]*\]|[^./{}\[])+)"
_TERM = r"^(.*?)([+-]?[0-9]+)?$"


# ----------------------------------------------------------------- definitions

@dataclass(frozen=True)
class Definition:
    """An atom as ``value`` times ``unit``; base atoms and nonlinear ones have no unit."""

    value: float | None
    unit: str | None
    metric: bool


@dataclass(frozen=True)
class Atom:
    """An atom in base atoms; ``factor`` and ``dims`` are None where it has no fixed ratio to them."""

    factor: float | None
    dims: dict[str, int] | None
    metric: bool


def read_definitions(text: str) -> dict[str, Definition]:
    """The atoms that a definition file lists, in its order."""
    found = {atom: Definition(1.0, None, True) for atom in BASE_ATOMS}
    for line in text.splitlines():
        if not line or line.startswith("#"):
            continue
        names, _, rest = line.partition(" = ")
        value, *more = rest.split()
        family = more.pop()[1:].split(",") if more and more[-1].startswith("@") else [""]
        metric = "metric" in more
        for member in family:
            for name in names.split(","):
                if value in ("base", "nonlinear"):
                    made = Definition(1.0 if value == "base" else None, None, metric)
                else:
                    made = Definition(float(value), more[0].replace("@", member), metric)
                name = name.replace("@", member)
                if name in found:
                    raise ValueError(f"{name} is defined twice")
                found[name] = made
    return found


def _split_term(term: str, known: dict[str, Definition]) -> tuple[float, str | None, int]:
    """A term of a definition as prefix value or number, atom, and exponent."""
    if term.isdigit():
        return float(term), None, 1
    name, exponent = re.match(_TERM, term).groups()
    if name in known:
        return 1.0, name, int(exponent or 1)
    for length in (1, 2):
        atom = name[length:]
        if name[:length] in PREFIXES and atom in known and known[atom].metric:
            return PREFIXES[name[:length]], atom, int(exponent or 1)
    raise ValueError(f"no unit: {term}")


def close_definitions(definitions: dict[str, Definition]) -> dict[str, Atom]:
    """Every atom in base atoms, by substituting definitions until nothing else is left."""
    closed: dict[str, Atom] = {}

    def close(name: str, above: tuple[str, ...]) -> Atom:
        if name in above:
            raise ValueError("defined by itself: " + " -> ".join([*above, name]))
        if name in closed:
            return closed[name]
        own = definitions[name]
        factor, dims = own.value, None if own.value is None else {name: 1}
        if own.unit is not None:
            dims = {}
            for token in re.finditer(_TOKEN, own.unit):
                number, atom, exponent = _split_term(token[1], definitions)
                exponent *= -1 if token[0].startswith("/") else 1
                part = close(atom, (*above, name)) if atom else Atom(1.0, {}, False)
                if part.factor is None:
                    raise ValueError(f"{name} is defined by {atom}, which has no fixed ratio")
                factor *= (number * part.factor) ** exponent
                for base, power in part.dims.items():
                    dims[base] = dims.get(base, 0) + power * exponent
            dims = {base: power for base, power in dims.items() if power}
        closed[name] = Atom(factor, dims, own.metric)
        return closed[name]

    for name in definitions:
        close(name, ())
    return closed


@lru_cache(maxsize=1)
def atoms() -> dict[str, Atom]:
    """All atoms that units may be written in."""
    text = resources.files(__package__).joinpath("unit_definitions.txt").read_text(encoding="utf-8")
    return close_definitions(read_definitions(text))


def atom_table(spark: SparkSession) -> DataFrame:
    """One row per atom: atom, factor, dims and metric."""
    rows = [(name, a.factor, a.dims, a.metric) for name, a in atoms().items()]
    return spark.createDataFrame(rows, "atom string, factor double, dims map<string,int>, metric boolean")


# ----------------------------------------------------------------- lookups
# The atoms, prefixes and aliases are constants, so they enter the plan as
# maps: a term resolves by a lookup inside a projection, with no join and no
# shuffle. They are written as JSON, which the optimizer turns into one literal.

def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value) -> str:
    return f"CAST({float(value)!r} AS DOUBLE)"


@lru_cache(maxsize=None)
def _atom_json(metric_only: bool) -> str:
    return json.dumps({n: {"f": a.factor, "d": a.dims} for n, a in atoms().items() if a.metric or not metric_only})


def _atom_map(metric_only: bool) -> Column:
    return F.from_json(F.lit(_atom_json(metric_only)), "map<string,struct<f:double,d:map<string,int>>>")


def _prefix_map() -> Column:
    return F.from_json(F.lit(json.dumps(PREFIXES)), "map<string,double>")


def _alias_map(aliases) -> Column:
    if not aliases:
        return F.expr("CAST(map() AS MAP<STRING, STRUCT<meant: STRING, f: DOUBLE>>)")
    entries = [
        f"{_sql_text(u)}, named_struct('meant', {_sql_text(m)}, 'f', {_sql_double(f)})" for u, m, f in aliases
    ]
    return F.expr("map(" + ", ".join(entries) + ")")


# ----------------------------------------------------------------- parsing

def parse_terms(text: Column) -> Column:
    """The terms of a unit string, as an array of structs in written order:
    factor, atom, exponent, atom_factor, atom_dims, resolved."""
    atoms, metric_atoms, prefixes = _atom_map(False), _atom_map(True), _prefix_map()

    def term_of(tok: Column) -> Column:
        op = F.when(F.substring(tok, 1, 1).isin(".", "/"), F.substring(tok, 1, 1)).otherwise(F.lit(""))
        term = F.when(op != "", F.substring(tok, 2, 1 << 30)).otherwise(tok)
        sign = F.when(op == "/", F.lit(-1)).otherwise(F.lit(1))
        is_int = term.rlike(r"^[0-9]+$")
        is_note = term.rlike(r"^\{[^}]*\}$")
        body = F.regexp_extract(term, _TERM, 1)
        exp_txt = F.regexp_extract(term, _TERM, 2)
        exp = F.when(exp_txt == "", F.lit(1)).otherwise(exp_txt.try_cast("int"))
        exact = F.try_element_at(atoms, body)
        p1, a1 = F.try_element_at(prefixes, F.substring(body, 1, 1)), F.try_element_at(metric_atoms, F.substring(body, 2, 1 << 30))
        p2, a2 = F.try_element_at(prefixes, F.substring(body, 1, 2)), F.try_element_at(metric_atoms, F.substring(body, 3, 1 << 30))
        use1 = exact.isNull() & p1.isNotNull() & a1.isNotNull()
        use2 = exact.isNull() & ~use1 & p2.isNotNull() & a2.isNotNull()
        found = F.when(exact.isNotNull(), exact).when(use1, a1).when(use2, a2)
        atom = (
            F.when(exact.isNotNull(), body)
            .when(use1, F.substring(body, 2, 1 << 30))
            .when(use2, F.substring(body, 3, 1 << 30))
        )
        prefix_f = F.when(use1, p1).when(use2, p2).otherwise(F.lit(1.0))
        kind_atom = ~is_int & ~is_note
        return F.struct(
            tok.alias("token"),
            F.when(is_int, term.try_cast("double")).when(is_note, F.lit(1.0)).otherwise(prefix_f).alias("factor"),
            F.when(kind_atom, atom).alias("atom"),
            F.when(kind_atom, exp * sign).otherwise(sign).cast("int").alias("exponent"),
            F.when(kind_atom, found["f"]).alias("atom_factor"),
            F.when(kind_atom, found["d"]).alias("atom_dims"),
            (~kind_atom | (found.isNotNull() & exp.isNotNull())).alias("resolved"),
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.transform(tokens, term_of)


def unit_status(text: Column, terms: Column) -> Column:
    rebuilt = F.array_join(F.transform(terms, lambda t: t["token"]), "") == text
    # All terms but the first need a sign before them, and no unit begins with a dot.
    rebuilt &= F.forall(F.slice(terms, 2, 1 << 30), lambda t: t["token"].rlike("^[./]")) & ~text.startswith(".")
    return (
        F.when(text.rlike(r"[()]"), F.lit("unsupported"))
        .when(rebuilt & F.forall(terms, lambda t: t["resolved"]), F.lit("ok"))
        .otherwise(F.lit("unknown"))
    )


@lru_cache(maxsize=None)
def _parsed(column: str) -> Column:
    """parse_terms of a named column, built once per process: the expression
    only depends on the column name, and building it is the costly part."""
    return parse_terms(F.col(column))


@lru_cache(maxsize=None)
def _status_of(text: str, terms: str) -> Column:
    return unit_status(F.col(text), F.col(terms))


@lru_cache(maxsize=None)
def _canonical_of(text: str, terms: str, alias_factor: str) -> Column:
    return canonical(F.col(text), F.col(terms), F.col(alias_factor))


def unit_terms(units: DataFrame) -> DataFrame:
    """Terms of each distinct non-null unit string, as written (no aliases).

    Output: unit, position, factor, atom, exponent, status. A unit that is ''
    or not 'ok' gives a single row (0, 1.0, null, 0).
    """
    distinct = units.select("unit").where(F.col("unit").isNotNull()).distinct()
    parsed = distinct.select("unit", _parsed("unit").alias("terms"))
    parsed = parsed.select("unit", "terms", _status_of("unit", "terms").alias("status"))
    single = F.array(
        F.struct(
            F.lit(1.0).alias("factor"), F.lit(None).cast("string").alias("atom"), F.lit(0).alias("exponent")
        )
    )
    listed = F.transform("terms", lambda t: F.struct(t["factor"].alias("factor"), t["atom"].alias("atom"), t["exponent"].alias("exponent")))
    rows = F.when((F.col("status") == "ok") & (F.col("unit") != ""), listed).otherwise(single)
    return parsed.select("unit", "status", F.posexplode(rows).alias("position", "t")).select(
        "unit", F.col("position").cast("int"), "t.factor", "t.atom", "t.exponent", "status"
    )


def canonical(text: Column, terms: Column, alias_factor: Column) -> Column:
    """struct(factor, dims, status, dims_key) of a unit string (aliases
    already applied) from its parsed ``terms`` column."""
    status = unit_status(text, terms)
    factor = alias_factor * F.aggregate(
        terms,
        F.lit(1.0),
        lambda acc, t: acc * F.pow(t["factor"] * F.when(t["atom"].isNull(), 1.0).otherwise(t["atom_factor"]), t["exponent"]),
    )
    empty = F.create_map().cast("map<string,int>")
    dims = F.aggregate(
        terms,
        empty,
        lambda acc, t: F.map_zip_with(
            acc,
            F.transform_values(F.coalesce(t["atom_dims"], empty), lambda k, v: v * t["exponent"]),
            lambda k, a, b: (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast("int"),
        ),
    )
    dims = F.map_filter(dims, lambda k, v: v != 0)
    # An atom without a fixed ratio leaves the whole unit without factor and dimension.
    ok = (status == "ok") & factor.isNotNull()
    key = F.array_join(
        F.transform(F.array_sort(F.map_entries(dims)), lambda e: F.concat(e["key"], F.lit(":"), e["value"].cast("string"))),
        ",",
    )
    return F.struct(
        F.when(ok, factor).alias("factor"),
        F.when(ok, dims).alias("dims"),
        status.alias("status"),
        F.when(ok, key).alias("dims_key"),
    )


def unit_dimension(units: DataFrame, aliases=UNIT_ALIASES) -> DataFrame:
    """Factor and base-unit exponents of each distinct non-null unit string.

    Output: unit, factor, dims (map of base unit to exponent, zeros removed),
    status, and dims_key (the dims as sorted text, for comparisons and joins).
    Aliases are applied to the whole string first. One projection over the
    distinct vocabulary: no join and no shuffle beyond the distinct.
    """
    distinct = units.select("unit").where(F.col("unit").isNotNull()).distinct()
    alias = F.try_element_at(_alias_map(aliases), F.col("unit"))
    meant = distinct.select(
        "unit",
        F.coalesce(alias["meant"], F.col("unit")).alias("text"),
        F.coalesce(alias["f"], F.lit(1.0)).alias("alias_factor"),
    )
    # Parsed once into a column; status, factor and dims read that column.
    parsed = meant.withColumn("terms", _parsed("text"))
    c = _canonical_of("text", "terms", "alias_factor")
    return parsed.select("unit", c.alias("c")).select("unit", "c.factor", "c.dims", "c.status", "c.dims_key")


def units_of(*frames: DataFrame) -> DataFrame:
    """The distinct non-null unit strings of several frames' 'unit' columns."""
    out = None
    for f in frames:
        u = f.select("unit").where(F.col("unit").isNotNull())
        out = u if out is None else out.unionByName(u)
    return out.distinct()


def with_conversion(df: DataFrame, dim: DataFrame, src: str, dst: str, prefix: str = "cv") -> DataFrame:
    """Attach the factor that restates a quantity in ``src`` units in ``dst``
    units, and a status, using the dimension table ``dim``.

    Columns added: ``{prefix}_ratio`` (null unless convertible) and
    ``{prefix}_status``: 'ok', 'null_unit', 'unknown' or 'nonconformant'.
    Identical strings convert with ratio 1.
    """
    # No broadcast hint: the vocabulary is small in practice but not bounded,
    # so the planner's size checks (file size, then the runtime size under
    # adaptive execution) choose between broadcasting and a shuffle join.
    d = dim.select("unit", "factor", "status", "dims_key")
    a = d.select(
        F.col("unit").alias(f"{prefix}_a_unit"),
        F.col("factor").alias(f"{prefix}_a_f"),
        F.col("status").alias(f"{prefix}_a_s"),
        F.col("dims_key").alias(f"{prefix}_a_d"),
    )
    b = d.select(
        F.col("unit").alias(f"{prefix}_b_unit"),
        F.col("factor").alias(f"{prefix}_b_f"),
        F.col("status").alias(f"{prefix}_b_s"),
        F.col("dims_key").alias(f"{prefix}_b_d"),
    )
    j = df.join(a, F.col(src) == F.col(f"{prefix}_a_unit"), "left").join(
        b, F.col(dst) == F.col(f"{prefix}_b_unit"), "left"
    )
    s, t = F.col(src), F.col(dst)
    both_ok = (F.col(f"{prefix}_a_s") == "ok") & (F.col(f"{prefix}_b_s") == "ok")
    status = (
        F.when(s.isNull() | t.isNull(), F.lit("null_unit"))
        .when(s == t, F.lit("ok"))
        .when(~F.coalesce(both_ok, F.lit(False)), F.lit("unknown"))
        .when(F.col(f"{prefix}_a_d") != F.col(f"{prefix}_b_d"), F.lit("nonconformant"))
        .otherwise(F.lit("ok"))
    )
    ratio = F.when(s == t, F.lit(1.0)).when(
        status == "ok", F.try_divide(F.col(f"{prefix}_a_f"), F.col(f"{prefix}_b_f"))
    )
    j = j.withColumn(f"{prefix}_status", status).withColumn(f"{prefix}_ratio", ratio)
    return j.drop(*[c for c in j.columns if c.startswith(f"{prefix}_a_") or c.startswith(f"{prefix}_b_")])
