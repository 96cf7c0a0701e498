"""Scalar column expressions over text, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as published: optional sign, digits with an optional
# fraction, or a bare fraction. Thousands commas are removed beforehand.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def cleaned_number_text(value: Column) -> Column:
    """The value with thousands commas removed and surrounding spaces trimmed."""
    return F.trim(F.regexp_replace(value, ",", ""))


def is_readable(value: Column) -> Column:
    """True when the value, with commas removed and spaces trimmed, is a decimal number."""
    return F.coalesce(cleaned_number_text(value).rlike(DECIMAL_PATTERN), F.lit(False))


def readable_double(value: Column) -> Column:
    """The value as a double when readable, else null."""
    txt = cleaned_number_text(value)
    return F.when(txt.rlike(DECIMAL_PATTERN), txt.try_cast("double"))


def readable_decimal(value: Column, scale: int = 2) -> Column:
    """The value rounded half up to ``scale`` decimals, when readable."""
    txt = cleaned_number_text(value)
    exact = txt.try_cast("decimal(38,10)")
    return F.when(txt.rlike(DECIMAL_PATTERN), F.round(exact, scale).try_cast(f"decimal(10,{scale})"))


def positive_size(size: Column) -> Column:
    """A farm size as a number: trimmed, commas removed; null unless a positive number."""
    value = readable_double(size)
    return F.when(value > 0, value)


def commodity_label(commodity: Column, class_desc: Column, util_desc: Column) -> Column:
    """Commodity, then ', class' unless 'ALL CLASSES', then ', use' unless
    'ALL UTILIZATION PRACTICES'. Any null part makes the label null."""
    cls = F.when(class_desc == "ALL CLASSES", F.lit("")).otherwise(F.concat(F.lit(", "), class_desc))
    use = F.when(util_desc == "ALL UTILIZATION PRACTICES", F.lit("")).otherwise(
        F.concat(F.lit(", "), util_desc)
    )
    return F.concat(commodity, cls, use)


def label_ancestors(label: Column) -> Column:
    """Prefixes of a label ending before each ', ', then the label itself,
    shortest first: 'A, B, C' gives ['A', 'A, B', 'A, B, C']."""
    parts = F.split(label, ", ")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, 1, i), ", "),
    )


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """Text before the last '/' of a path, '' when it has none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def first_segment(path: Column) -> Column:
    """Text before the first '/' of a path; null when the path has no '/'."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1))


def farm_key(authority: Column, farm: Column) -> Column:
    return F.concat(authority, F.lit("/"), farm)


def farm_of_file(source_file: Column) -> Column:
    """The farm folder of a schedule or operation file: its path less the last part."""
    return parent_dir(source_file)


def commodity_from_filename(path: Column) -> Column:
    """Base name without '.csv' and its first three characters, '_' as a space,
    trimmed and upper-cased: 'CA-Corn,_Grain.csv' gives 'CORN, GRAIN'."""
    stem = F.regexp_replace(base_name(path), r"\.csv$", "")
    return F.upper(F.trim(F.translate(F.substring(stem, 4, 1 << 30), "_", " ")))


def is_regional_price_file(path: Column) -> Column:
    """A per-state price file: base name of two characters, then '-prices.csv'."""
    return F.coalesce(base_name(path).rlike(r"^.{2}-prices\.csv$"), F.lit(False))


# Exact recodes of crop names in the document store (old spelling -> alias).
CROP_ALIASES = {
    "Corn Grain": "Corn Grains",
    "Lentils": "Lentil",
    "Sugarbeets": "Sugar Beets",
    "Fescue Seet": "Fescue Seed",
}


def crop_alias(crop: Column, aliases: dict[str, str] | None = None) -> Column:
    mapping = aliases if aliases is not None else CROP_ALIASES
    if not mapping:
        return crop
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, crop), crop)


def crop_and(crop: Column) -> Column:
    """The crop with its first '/' replaced by 'and'."""
    return F.regexp_replace(crop, r"^([^/]*)/", "$1and")


def crop_slug(crop: Column) -> Column:
    """File-name slug: first '/' becomes 'and', each whitespace character '_'."""
    return F.regexp_replace(crop_and(crop), r"\s", "_")


def null_safe_key(*cols: Column) -> Column:
    """Parts joined by '|', nulls written as ''."""
    return F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in cols])
