"""Labor lines, wage projections and priced yields, on made-up rows."""

import datetime as dt

from cropcost.operators import budget_docs, labor
from cropcost.plans import farm
from tests.tables import state_row, survey_row, write_tables


def test_every_row_of_the_labor_sheet_gives_two_lines(spark):
    amounts = spark.createDataFrame(
        [(1, "default", "Lentil", "Seed", "CA", "[lb_av]", 60.0)], "doc_id bigint, budget string, crop string, item string, location string, unit string, amount double"
    )
    sheet = spark.createDataFrame(
        [("California", "Lentils", 1.5, 2.0), ("California", "Lentils", 1.5, 2.0), ("California", "Hops", None, 9.0), ("Calif.", "Hops", 1.0, 1.0)],
        "state string, crop string, machine_h double, other_h double",
    )
    states = spark.createDataFrame([("California", "CA")], "state string, state_abbr string")
    found = sorted(map(tuple, budget_docs.labor_hours_append(amounts, sheet, states).drop("doc_id").collect()), key=str)
    machine, other = ("default", "Lentil", "oes452091", "CA", "h", 1.5), ("default", "Lentil", "oes452092", "CA", "h", 2.0)
    assert found == sorted([
        ("default", "Lentil", "Seed", "CA", "[lb_av]", 60.0), machine, machine, other, other,
        ("default", "Hops", "oes452091", "CA", "h", None), ("default", "Hops", "oes452092", "CA", "h", 9.0),
    ], key=str)


def test_labor_types_without_pay_are_projected_as_null(spark):
    wages = spark.createDataFrame(
        [("06001", "111", 2005, 10.0), ("06003", "111", 2007, 14.0), ("41001", "115", 2005, None)],
        "area_fips string, industry_code string, year int, avg_hourly_pay double",
    )
    states = spark.createDataFrame([("06",), ("41",)], "state_fips string")
    found = {(r.state_fips, r.labor_type, r.year): (r.value, r.pooled) for r in labor.trend_projection(wages, states, 2008, 2009).collect()}
    assert len(found) == 8
    assert found["06", "111", 2008] == (16.0, False) and found["41", "111", 2009] == (18.0, True)
    assert found["06", "115", 2008] == found["41", "115", 2009] == (None, True)


def test_yields_of_a_farm_without_size_are_priced(spark):
    folder = write_tables(spark, {
        "farm_sites": [(1, "aa", "f1", "06113", "CORN", None, None, "aa/farms.csv"), (2, "aa", "f2", "06113", "CORN", "2", None, "aa/farms.csv")],
        "schedule_entries": [
            (f"aa/{f}/schedule.csv", dt.date(2009, 9, 1), "1 mon", "harvest", y, u) for f in ("f1", "f2") for y, u in ((3.0, "[ston_us]"), (4.0, "bale"))
        ],
        "survey_records": [
            survey_row(year="2009", commodity_desc="CORN", statisticcat_desc="PRICE RECEIVED", unit_desc="$ / TON", agg_level_desc="STATE", state_fips_code="06", value="10")
        ],
        "state_profiles": [state_row("California", "6", "CA")],
    })
    found = {r.farm: (r.revenue, r.yield_rows, r.priced_yield_rows) for r in farm.net_return(spark, folder).collect()}
    assert found == {"aa/f1": (None, 2, 1), "aa/f2": (60.0, 2, 1)}
