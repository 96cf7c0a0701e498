"""The budget document store: current versions, reshaping and migration.

Documents arrive as versions keyed by ``doc_id``. The current document is the
version with the latest ``modified_at``; ties go to the greater value (nulls
lowest), then to the greater item, unit, state, crop, budget and collection.
Choosing by a maximum makes the merge order-insensitive and idempotent:
redeliveries change nothing and late old versions never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcost.functions.text import crop_alias, crop_and, crop_slug
from cropcost.operators.geography import state_dimension

DOC_COLUMNS = ("doc_id", "collection", "state", "crop", "budget", "item", "unit", "value", "modified_at")
PRECEDENCE = ("modified_at", "value", "item", "unit", "state", "crop", "budget", "collection")

# The authority code given to regional price rows migrated from cost documents.
DEFAULT_COST_AUTHORITY = "UCD"

# An hour on a machine takes more paid time than the hour itself.
MACHINE_HOUR_WEIGHT = 1.3


def current_documents(docs: DataFrame) -> DataFrame:
    """One row per doc_id: its winning version (see module docstring)."""
    best = docs.groupBy("doc_id").agg(F.max(F.struct(*PRECEDENCE)).alias("w"))
    return best.select("doc_id", *[F.col(f"w.{c}").alias(c) for c in DOC_COLUMNS if c != "doc_id"]).select(
        *DOC_COLUMNS
    )


def _with_state(current: DataFrame, states: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose state name is known (with its
    abbreviation) and the quarantined rest. Names match exactly. With
    ``strict``, an unknown name fails the job instead of being quarantined."""
    lookup = F.broadcast(
        states.groupBy(F.col("state").alias("state")).agg(F.min("state_abbr").alias("abbr"))
    )
    if strict:
        checked = current.join(lookup, "state", "left").withColumn(
            "abbr",
            F.when(F.col("abbr").isNull(), F.raise_error(F.concat(F.lit("unknown state: "), F.coalesce("state", F.lit("null")))))
            .otherwise(F.col("abbr")),
        )
        return checked, current.limit(0)
    known = current.join(lookup, "state")
    unknown = current.join(lookup, "state", "left_anti")
    return known, unknown


def state_cost_rows(current: DataFrame, states: DataFrame, authority: str = DEFAULT_COST_AUTHORITY,
                    strict: bool = False):
    """Regional price rows from current cost documents; returns (rows, quarantined)."""
    known, unknown = _with_state(current.where(F.col("collection") == "costs"), states, strict)
    rows = known.select(
        "doc_id", "budget", "item", F.col("abbr").alias("location"),
        F.lit(None).cast("int").alias("year"), F.lit(authority).alias("auth_id"),
        F.col("value").alias("price"), "unit",
    )
    return rows, unknown


def crop_amount_rows(current: DataFrame, states: DataFrame, strict: bool = False):
    """Regional production rows from current amount documents; returns (rows, quarantined)."""
    known, unknown = _with_state(current.where(F.col("collection") == "amounts"), states, strict)
    rows = known.select(
        "doc_id", "budget", crop_and(F.col("crop")).alias("crop"), "item",
        F.col("abbr").alias("location"), "unit", F.col("value").alias("amount"),
    )
    return rows, unknown


def crop_slugs(docs: DataFrame, aliases=None) -> DataFrame:
    """Distinct crop names of amount documents with their alias and file slug."""
    crops = docs.where((F.col("collection") == "amounts") & F.col("crop").isNotNull()).select("crop").distinct()
    return crops.select("crop", crop_alias(F.col("crop"), aliases).alias("aliased"), crop_slug(F.col("crop")).alias("slug"))


def migration_files(costs: DataFrame, amounts: DataFrame) -> dict[str, DataFrame]:
    """Rows of the default budget by kind, each tagged with the file it goes to:
    '<ST>-costs' for costs, '<ST>-<crop slug>' for amounts ('null' without crop)."""
    slug = F.coalesce(F.regexp_replace(F.col("crop"), r"\s", "_"), F.lit("null"))
    default = F.col("budget") == "default"
    return {
        "costs": costs.where(default).withColumn("file", F.concat(F.col("location"), F.lit("-costs"))),
        "amounts": amounts.where(default).withColumn("file", F.concat(F.col("location"), F.lit("-"), slug)),
    }


def labor_hours_append(amounts: DataFrame, sheet: DataFrame, states: DataFrame) -> DataFrame:
    """Append labor hours as occupation-coded lines to the default budgets.

    ``sheet``: state (name), crop, machine_h, other_h. Each of its rows gives
    two lines, in hours: machine hours as 'oes452091' and other hours as
    'oes452092'. They join the 'default' budget of that state and crop, old
    spellings of crops under the current name, and a crop without a budget gets
    one. Repeated rows and rows without hours are kept; existing lines stay.
    """
    names = states.groupBy("state").agg(F.min("state_abbr").alias("abbr"))
    hours = sheet.join(names, "state").select(F.col("abbr").alias("state"), crop_and(crop_alias(F.col("crop"))).alias("crop"), F.inline(F.array(
        F.struct(F.lit("oes452091").alias("code"), F.col("machine_h").alias("amount")),
        F.struct(F.lit("oes452092").alias("code"), F.col("other_h").alias("amount")),
    )))
    labor = hours.select(
        F.lit(None).cast("long").alias("doc_id"),
        F.lit("default").alias("budget"),
        "crop",
        F.col("code").alias("item"),
        F.col("state").alias("location"),
        F.lit("h").alias("unit"),
        F.col("amount").cast("double").alias("amount"),
    )
    return amounts.unionByName(labor)


def default_budget_cost(current: DataFrame, sheet: DataFrame, wages: DataFrame, states: DataFrame) -> DataFrame:
    """Cost of each state and crop's default budget, with labor from the labor-hours sheet.

    The sheet replaces the budgets' own labor lines. Its hours are valued at
    the state's mean hourly pay, machine hours ``MACHINE_HOUR_WEIGHT`` times.
    Inputs take the mean price of the same item and unit in the state's default
    costs. A budget without hours, or without a wage, has no total.
    """
    costs, _ = state_cost_rows(current, states)
    amounts, _ = crop_amount_rows(current, states)
    default = F.col("budget") == "default"
    labor = F.col("item").startswith("Labor") | F.col("item").startswith("oes")
    lines = amounts.where(default & ~F.coalesce(labor, F.lit(False))).groupBy(
        "location", crop_alias(F.col("crop")).alias("crop"), "item", "unit"
    ).agg(F.sum("amount").alias("amount"), F.count("amount").alias("known"), F.count(F.lit(1)).alias("lines"))
    prices = costs.where(default & F.col("price").isNotNull()).groupBy(
        F.col("location").alias("p_location"), F.col("item").alias("p_item"), F.col("unit").alias("p_unit")
    ).agg(F.avg("price").alias("price"))
    same = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in ("location", "item", "unit")]
    priced = F.when(F.col("price").isNotNull(), F.col("known")).otherwise(0)
    inputs = lines.join(prices, same, "left").groupBy("location", "crop").agg(
        F.sum(F.col("amount") * F.col("price")).alias("input_cost"),
        F.sum(priced).alias("priced_lines"), F.sum(F.col("lines") - priced).alias("unpriced_lines"),
    )

    names = states.groupBy("state").agg(F.min("state_abbr").alias("location"))
    hours = sheet.where("info != ''").join(names, "state").groupBy("location", crop_alias(crop_and(F.col("crop"))).alias("crop")).agg(
        F.sum(F.col("machine_h").try_cast("double")).alias("machine_hours"), F.sum(F.col("other_h").try_cast("double")).alias("other_hours")
    )
    pay = wages.where("avg_hourly_pay is not null").groupBy(F.substring("area_fips", 1, 2).alias("fips")).agg(
        F.avg("avg_hourly_pay").alias("wage")
    )
    pay = state_dimension(states).groupBy(F.col("abbr").alias("location")).agg(F.min("fips").alias("fips")).join(pay, "fips").drop("fips")

    sums = ("input_cost", "priced_lines", "unpriced_lines", "machine_hours", "other_hours")
    both = inputs.unionByName(hours, allowMissingColumns=True).groupBy("location", "crop").agg(*[F.sum(c).alias(c) for c in sums])
    labor_cost = F.col("wage") * (MACHINE_HOUR_WEIGHT * F.col("machine_hours") + F.col("other_hours"))
    return both.join(pay, "location", "left").select(
        "location", "crop", F.coalesce("input_cost", F.lit(0.0)).alias("input_cost"), "machine_hours", "other_hours", "wage",
        labor_cost.alias("labor_cost"), (F.coalesce("input_cost", F.lit(0.0)) + labor_cost).alias("total_cost"),
        F.coalesce("priced_lines", F.lit(0)).alias("priced_lines"), F.coalesce("unpriced_lines", F.lit(0)).alias("unpriced_lines"),
    )
