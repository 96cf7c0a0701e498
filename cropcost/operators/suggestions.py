"""Suggestions for misspelt names: the known names at the least edit distance.

Two names that differ by up to d insertions, deletions and replacements have a
form in common after up to d characters have been deleted from each. Names meet
by such forms in a join of equal values, and only those that meet have their
distance computed, so no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GREATEST_DISTANCE = 1


def deletion_forms(names: DataFrame, distance: int) -> DataFrame:
    """(name, plain, form) for each form of ``plain`` that up to ``distance`` deletions leave."""
    forms = names.select("name", "plain", F.col("plain").alias("form")).distinct()
    for _ in range(distance):
        at = F.when(F.length("form") > 0, F.sequence(F.lit(1), F.length("form")))
        shorter = F.transform(at, lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form"))))
        forms = forms.unionByName(forms.select("name", "plain", F.explode(shorter).alias("form"))).distinct()
    return forms


def suggest_names(unknown: DataFrame, known: DataFrame, distance: int = GREATEST_DISTANCE) -> DataFrame:
    """The nearest known names of each unknown one.

    ``unknown``: kind, name, uses. ``known``: kind, name, and rows, which says
    how common the name is. Case and outer spaces don't count. Output: kind,
    name, uses, suggestion, distance, and best, which marks the most common
    suggestion, then the one that sorts first. A name without any suggestion
    has one row with nulls.
    """
    plain = F.lower(F.trim("name")).alias("plain")
    asked = deletion_forms(unknown.select("name", plain).distinct(), distance)
    given = deletion_forms(known.select("name", plain).distinct(), distance)
    met = asked.join(given.select(F.col("name").alias("suggestion"), F.col("plain").alias("other"), "form"), "form")
    near = met.select("name", "plain", "suggestion", "other").distinct().withColumn("distance", F.levenshtein("plain", "other"))
    near = near.where(F.col("distance") <= distance).select("name", "suggestion", "distance")
    named = unknown.join(near, "name").join(known.select("kind", F.col("name").alias("suggestion"), "rows"), ["kind", "suggestion"])
    own = Window.partitionBy("kind", "name")
    nearest = named.withColumn("least", F.min("distance").over(own)).where("distance = least")
    best = F.row_number().over(own.orderBy(F.desc("rows"), "suggestion")) == 1
    nearest = nearest.select("kind", "name", "suggestion", "distance", best.alias("best"))
    return unknown.join(nearest, ["kind", "name"], "left").select(
        "kind", "name", "uses", "suggestion", "distance", F.coalesce("best", F.lit(False)).alias("best")
    )
