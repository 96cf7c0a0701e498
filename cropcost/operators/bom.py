"""Bill of materials: implied inputs, cycles and reachable materials.

The requirement graph (material -> requires, with an amount per unit of the
parent) is a catalog: it does not grow with the number of farms. Paths are
therefore walked on the graph alone, one join per level with a checkpoint
cutting the lineage at each level, and the walked paths are joined to the
operation lines once. The facts are never iterated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcost.config import cut_lineage
from cropcost.functions.units import with_conversion

MAX_DEPTH = 10


def requirement_edges(requirements: DataFrame) -> DataFrame:
    """Distinct edges with the unit split into the child's unit (before the
    last '/') and the parent unit it is quoted per (after it)."""
    unit = F.col("unit")
    has_slash = F.coalesce(F.instr(unit, "/") > 0, F.lit(False))
    return requirements.select("authority", "material", "requires", "amount", "unit").distinct().select(
        "authority",
        "material",
        "requires",
        "amount",
        F.when(has_slash, F.regexp_extract(unit, r"^(.*)/[^/]*$", 1)).otherwise(unit).alias("child_unit"),
        F.when(has_slash, F.regexp_extract(unit, r"/([^/]*)$", 1)).alias("per_unit"),
    )


def requirement_paths(edges: DataFrame, dim: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Every simple path of one or more edges from each material, per authority.

    Output: authority, root_material, material (last node), depth, path
    (materials from the root), first_per (the unit the first edge is quoted
    per), mult (amount of the last node per unit of first_per, null when an
    amount is missing or a unit cannot be restated), unit (the last child's
    unit). A path with a null mult is kept but not extended.
    """
    level = edges.select(
        "authority",
        F.col("material").alias("root_material"),
        F.col("requires").alias("material"),
        F.lit(1).alias("depth"),
        F.array("material", "requires").alias("path"),
        F.col("per_unit").alias("first_per"),
        F.col("amount").cast("double").alias("mult"),
        F.col("child_unit").alias("unit"),
    ).where(F.col("material") != F.col("root_material"))
    # The first level is a projection of the edges, cheap to recompute;
    # deeper levels are written as they are reached.
    levels = [level]
    nxt_edges = edges.select(
        F.col("authority").alias("e_authority"),
        F.col("material").alias("e_material"),
        F.col("requires").alias("e_requires"),
        F.col("amount").alias("e_amount"),
        F.col("child_unit").alias("e_child_unit"),
        F.col("per_unit").alias("e_per_unit"),
    )
    for depth in range(2, max_depth + 1):
        frontier = level.where(F.col("mult").isNotNull())
        j = frontier.join(
            nxt_edges,
            frontier["authority"].eqNullSafe(F.col("e_authority"))
            & (frontier["material"] == F.col("e_material"))
            & ~F.array_contains(frontier["path"], F.col("e_requires")),
        )
        j = with_conversion(j, dim, "unit", "e_per_unit", prefix="step")
        level = j.select(
            "authority",
            "root_material",
            F.col("e_requires").alias("material"),
            F.lit(depth).alias("depth"),
            F.array_append("path", F.col("e_requires")).alias("path"),
            "first_per",
            (F.col("mult") * F.col("e_amount") * F.col("step_ratio")).alias("mult"),
            F.col("e_child_unit").alias("unit"),
        )
        if level.isEmpty():
            break
        level = cut_lineage(level)
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def explode_requirements(lines: DataFrame, paths: DataFrame, dim: DataFrame) -> DataFrame:
    """Operation lines plus the inputs they imply through the requirements.

    ``lines``: farm, authority, operation, material, amount, unit. Depth 0 is
    the line itself. A depth-1 input's amount is the edge amount times the
    line amount restated in the unit the edge is quoted per; deeper inputs
    multiply along the path. When the first restatement is impossible or the
    line amount is null, the depth-1 input has a null amount and no children.
    """
    base = lines.select(
        "farm",
        "authority",
        "operation",
        F.col("material").alias("root_material"),
        "material",
        F.lit(0).alias("depth"),
        F.col("amount").cast("double").alias("amount"),
        "unit",
        F.array("material").alias("path"),
    )
    p = paths.select(
        F.col("authority").alias("p_authority"),
        F.col("root_material").alias("p_root"),
        F.col("material").alias("p_material"),
        F.col("depth").alias("p_depth"),
        F.col("path").alias("p_path"),
        F.col("first_per").alias("p_first_per"),
        F.col("mult").alias("p_mult"),
        F.col("unit").alias("p_unit"),
    )
    j = lines.join(p, (lines["authority"] == F.col("p_authority")) & (lines["material"] == F.col("p_root")))
    j = with_conversion(j, dim, "unit", "p_first_per", prefix="first")
    first = F.col("amount") * F.col("first_ratio")
    j = j.where((F.col("p_depth") == 1) | first.isNotNull())
    children = j.select(
        "farm",
        "authority",
        "operation",
        F.col("material").alias("root_material"),
        F.col("p_material").alias("material"),
        F.col("p_depth").alias("depth"),
        (first * F.col("p_mult")).alias("amount"),
        F.col("p_unit").alias("unit"),
        F.col("p_path").alias("path"),
    )
    return base.unionByName(children)


def cyclic_part(edges: DataFrame) -> DataFrame:
    """The edges that can lie on a loop or between loops.

    Edges from a material that nothing requires, or to one that requires
    nothing, are on no loop. They are taken away until there are none, which
    takes half as many rounds as the graph without its loops has levels.
    """
    left = edges.count()
    while left:
        required = edges.select(F.col("authority").alias("r_authority"), F.col("requires").alias("r_material")).distinct()
        requiring = edges.select(F.col("authority").alias("r_authority"), F.col("material").alias("r_material")).distinct()
        same = F.col("authority").eqNullSafe(F.col("r_authority"))
        edges = cut_lineage(
            edges.join(required, same & (F.col("material") == F.col("r_material")), "left_semi")
            .join(requiring, same & (F.col("requires") == F.col("r_material")), "left_semi")
        )
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def requirement_cycles(requirements: DataFrame) -> DataFrame:
    """Materials whose requirements lead back to themselves, with the fewest
    edges of such a loop, per authority (a null authority is its own group).

    Breadth-first search from every material that may lie on a loop, all at
    once. Each round extends the newly reached (start, node) pairs by one edge.
    A start that is reached again has its shortest loop and leaves the search,
    so short loops cost few rounds however large the graph is.
    """
    edges = cyclic_part(requirements.select("authority", "material", "requires").distinct())
    e = edges.select(
        F.col("authority").alias("e_authority"),
        F.col("material").alias("e_material"),
        F.col("requires").alias("e_requires"),
    )
    new = edges.select("authority", F.col("material").alias("start"), F.col("requires").alias("node"), F.lit(1).alias("dist"))
    # Rounds are written once each and read together, never written again.
    reached = new
    dist = 1
    while not new.isEmpty():
        dist += 1
        closed = new.where("node = start").select(F.col("authority").alias("c_authority"), F.col("start").alias("c_start"))
        frontier = new.join(closed, F.col("authority").eqNullSafe(F.col("c_authority")) & (F.col("start") == F.col("c_start")), "left_anti")
        step = (
            frontier.join(e, F.col("authority").eqNullSafe(F.col("e_authority")) & (F.col("node") == F.col("e_material")))
            .select("authority", "start", F.col("e_requires").alias("node"), F.lit(dist).alias("dist"))
            .distinct()
        )
        known = reached.select(F.col("authority").alias("k_authority"), F.col("start").alias("k_start"), F.col("node").alias("k_node"))
        new = cut_lineage(step.join(
            known,
            F.col("authority").eqNullSafe(F.col("k_authority")) & (F.col("start") == F.col("k_start")) & (F.col("node") == F.col("k_node")),
            "left_anti",
        ))
        reached = reached.unionByName(new)
    return (
        reached.where(F.col("node") == F.col("start"))
        .groupBy("authority", F.col("start").alias("material"))
        .agg(F.min("dist").cast("int").alias("cycle_length"))
    )


def reachable_materials(requirements: DataFrame, roots: DataFrame) -> DataFrame:
    """Materials reachable from each root over requirements of any authority,
    the root included. ``roots``: key, material. Output: key, material.

    The graph is walked once from each distinct root material, not from each key.
    """
    edges = cut_lineage(requirements.select("material", "requires").distinct())
    rooted = roots.select("key", F.col("material").alias("src")).distinct()
    e = edges.select(F.col("material").alias("e_m"), F.col("requires").alias("e_r"))
    new = cut_lineage(
        edges.select(F.col("material").alias("src"), F.col("requires").alias("dst")).join(rooted.select("src").distinct(), "src", "left_semi")
    )
    closure = new
    while not new.isEmpty():
        step = new.join(e, F.col("dst") == F.col("e_m")).select("src", F.col("e_r").alias("dst")).distinct()
        new = cut_lineage(step.join(closure, ["src", "dst"], "left_anti"))
        closure = closure.unionByName(new)
    reach = rooted.join(closure, "src").select("key", F.col("dst").alias("material"))
    return rooted.select("key", F.col("src").alias("material")).unionByName(reach).distinct()
