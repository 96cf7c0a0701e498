"""Build small input folders with the same table layout as real data."""

from __future__ import annotations

import os
import tempfile

SCHEMAS = {
    "farm_sites": "farm_id bigint, authority string, farm string, location string, commodity string, "
    "size string, unit string, source_file string",
    "material_catalog": "material string, authority string, unit string, class string, description string, "
    "source_file string",
    "material_requirements": "material string, requires string, amount double, unit string, authority string, "
    "source_file string",
    "file_manifest": "filename string, type string, location string, year int, commodity string, authority string, "
    "source_file string",
    "price_quotes": "quote_id bigint, source_file string, material string, location string, year int, price double, "
    "unit string, loaded_at timestamp_ntz",
    "schedule_entries": "source_file string, start date, duration string, operation string, yield double, unit string",
    "operation_lines": "source_file string, operation string, material string, amount double, unit string, note string",
    "crop_budget_lines": "source_file string, material string, location string, phase string, operation string, "
    "commodity string, unit string, amount double",
    "budget_docs": "doc_id bigint, collection string, state string, crop string, budget string, item string, "
    "unit string, value double, modified_at timestamp_ntz",
    "survey_records": ", ".join(
        f"{c} string"
        for c in (
            "year commodity_desc statisticcat_desc county_code source_desc unit_desc prodn_practice_desc freq_desc "
            "asd_desc domain_desc util_practice_desc value reference_period_desc class_desc asd_code agg_level_desc "
            "state_ansi domaincat_desc state_fips_code group_desc"
        ).split()
    ),
    "wage_records": "county string, area_fips string, own_code string, industry_code string, agglvl_code string, "
    "size_code string, year int, qtr string, disclosure_code string, area_title string, own_title string, "
    "industry_title string, agglvl_title string, size_title string, annual_avg_estabs_count string, "
    "annual_avg_emplvl string, total_annual_wages double, taxable_annual_wages double, annual_contributions double, "
    "annual_avg_wkly_wage double, avg_annual_pay double, avg_hourly_pay double, lq_disclosure_code string, "
    "lq_annual_avg_estabs_count double, lq_annual_avg_emplvl double, lq_total_annual_wages double, "
    "lq_taxable_annual_wages double, lq_annual_contributions double, lq_annual_avg_wkly_wage double, "
    "lq_avg_annual_pay double",
    "state_profiles": "state string, state_fips string, state_abbr string, length double, width double, "
    "height double, gvw double, sales_tax double, "
    + ", ".join(f"y{y}_{k} double" for y in range(2000, 2031) for k in ("onroad", "excise", "offroad")),
}


def survey_row(**kw) -> tuple:
    cols = [c.split()[0] for c in SCHEMAS["survey_records"].split(", ")]
    defaults = {
        "domain_desc": "TOTAL",
        "freq_desc": "ANNUAL",
        "reference_period_desc": "YEAR",
        "prodn_practice_desc": "ALL PRODUCTION PRACTICES",
        "class_desc": "ALL CLASSES",
        "util_practice_desc": "ALL UTILIZATION PRACTICES",
        "county_code": "",
        "asd_code": "",
    }
    defaults.update(kw)
    return tuple(defaults.get(c) for c in cols)


def state_row(state: str, fips: str, abbr: str, **fuel) -> tuple:
    n_fuel = 31 * 3
    values = [fuel.get(f"y{y}_{k}") for y in range(2000, 2031) for k in ("onroad", "excise", "offroad")]
    assert len(values) == n_fuel
    return (state, fips, abbr, 65.0, 8.5, 13.5, 80000.0, 7.25, *values)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table (missing ones empty) as <name>.parquet in a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
