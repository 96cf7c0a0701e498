"""The unit vocabulary of a data folder and its dimension table.

Every unit string that a job may compare is gathered from the unit columns
of the tables (plus the forms derived from them: quote units without the
currency numerator, and requirement units split at their last '/'), parsed
once, and checkpointed. Conversions then join a small checkpointed leaf
instead of re-deriving the vocabulary from the facts they convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcost.config import cut_lineage
from cropcost.functions.units import unit_dimension, units_of
from cropcost.operators.bom import requirement_edges
from cropcost.sources.tables import Tables

UNIT_TABLES = (
    "operation_lines",
    "material_catalog",
    "material_requirements",
    "price_quotes",
    "schedule_entries",
    "crop_budget_lines",
    "budget_docs",
)


def table_units(t: Tables) -> DataFrame:
    """Distinct non-null unit strings of the tables, as written."""
    return units_of(*[getattr(t, name).select("unit") for name in UNIT_TABLES])


def _quote_units(t: Tables) -> list[DataFrame]:
    return [
        t.price_quotes.select("unit"),
        t.price_quotes.select(F.regexp_replace("unit", r"^us\$/", "").alias("unit")),
    ]


def comparable_units(t: Tables, scope: str = "all") -> DataFrame:
    """Unit strings a job may compare. ``scope`` narrows the scan: 'farm'
    (operation lines, catalog, requirements, quotes), 'regional' (budget
    lines and quotes) or 'all'."""
    edges = requirement_edges(t.material_requirements)
    edge_units = [edges.select(F.col("child_unit").alias("unit")), edges.select(F.col("per_unit").alias("unit"))]
    if scope == "farm":
        frames = [t.operation_lines.select("unit"), t.material_catalog.select("unit"), *edge_units, *_quote_units(t)]
    elif scope == "regional":
        frames = [t.crop_budget_lines.select("unit"), *_quote_units(t)]
    else:
        frames = [table_units(t), *_quote_units(t), *edge_units]
    return units_of(*frames)


def dimension(t: Tables, scope: str = "all") -> DataFrame:
    """The unit dimension of the folder for ``scope``, written once per Tables."""
    attr = f"_unit_dimension_{scope}"
    dim = getattr(t, attr, None)
    if dim is None:
        dim = cut_lineage(unit_dimension(comparable_units(t, scope)))
        object.__setattr__(t, attr, dim)
    return dim
