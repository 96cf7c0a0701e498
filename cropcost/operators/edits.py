"""Vocabulary edits: renames of units and materials across tables.

An edit list is applied in order, each edit to the result of the previous
one. The list is composed into one mapping from the names before to the names
after all edits, so each table takes one join, however long the list is. Rows
that come to collide are kept as they are, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT_KINDS = ("replace_unit", "add_replace_unit")
MATERIAL_KINDS = ("replace_material", "add_replace_material")
EDIT_KINDS = UNIT_KINDS + MATERIAL_KINDS

# Spelling fixes for the unit vocabulary: misspelt or informal units seen in
# farm files, each renamed to its standard code.
UNIT_SPELLING_EDITS = (
    ("replace_unit", "hr", "h"),
    ("replace_unit", "Hr", "h"),
    ("replace_unit", "gal", "[gal_us]"),
    ("replace_unit", "[gal_us ]", "[gal_us]"),
    ("replace_unit", "lbs", "[lb_av]"),
    ("replace_unit", "[lb_av", "[lb_av]"),
    ("replace_unit", "acre", "[acr_us]"),
)


# Mappings up to this many names are sent to all tasks.
BROADCAST_NAMES = 100_000


def compose(edits, kinds) -> dict[str, str]:
    """What each name becomes after all edits of these kinds, given in order as (kind, old, new)."""
    after: dict[str, str] = {}
    for kind, old, new in reversed(edits):
        if kind in kinds and old != new:
            after[old] = after.get(new, new)
    return after


def compose_catalog(edits) -> dict[str, str | None]:
    """What each catalog material becomes: its new name if that is added, None if its rows are deleted."""
    after: dict[str, str | None] = {}
    for kind, old, new in reversed(edits):
        if kind in MATERIAL_KINDS and old != new:
            after[old] = after.get(new, new) if kind == "add_replace_material" else None
    return after


def _with_new_names(df: DataFrame, column: str, after: dict[str, str | None]) -> DataFrame:
    """Add ``_old``, the name where it is edited, and ``_new``, what it becomes."""
    names = df.sparkSession.createDataFrame(list(after.items()), "_old string, _new string")
    names = F.broadcast(names) if len(after) <= BROADCAST_NAMES else names
    return df.join(names, F.col(column) == F.col("_old"), "left")


def rename(df: DataFrame, column: str, after: dict[str, str]) -> DataFrame:
    """Replace whole values of a column by a mapping."""
    if not after:
        return df
    return _with_new_names(df, column, after).withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def apply_edits(lines: DataFrame, quotes: DataFrame, catalog: DataFrame, edits):
    """Apply ``edits`` (kind, old, new) to budget lines, price quotes and the
    material catalog; returns the three edited frames."""
    edits = list(edits)
    for kind, _, _ in edits:
        if kind not in EDIT_KINDS:
            raise ValueError(f"unknown edit kind {kind!r}")
    units, materials = compose(edits, UNIT_KINDS), compose(edits, MATERIAL_KINDS)
    lines, quotes = (rename(rename(df, "unit", units), "material", materials) for df in (lines, quotes))
    if kept := compose_catalog(edits):
        found = _with_new_names(catalog, "material", kept).where(F.col("_old").isNull() | F.col("_new").isNotNull())
        catalog = found.withColumn("material", F.coalesce("_new", "material")).drop("_old", "_new")
    return lines, quotes, catalog
