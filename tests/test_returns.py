"""Worked examples for county returns, causes of regional gaps, switch prices and delivered farms; all rows are made up for the tests."""

import datetime as dt
import uuid

import pytest
from cropcost.plans import farm
from cropcost.plans import regional as regional_plans
from tests.tables import state_row, survey_row, write_tables


@pytest.fixture(scope="module")
def sent_whole(spark):
    """The joins for which the costing of budget files sends one side whole to every task."""
    file = "aa/s1/CA-Hay.csv"
    folder = write_tables(spark, {
        "crop_budget_lines": [(file, "Seed", "CA", None, None, None, "h", 2.0)],
        "price_quotes": [(1, "aa/CA-prices.csv", "Seed", "CA", 2010, 3.0, "h", None)],
        "file_manifest": [(file, "production", "CA", 2011, "HAY", "aa", "aa/files.csv")],
    })
    costs = regional_plans.crop_cost(spark, folder)
    assert [r["cost"] for r in costs.collect()] == [6.0]
    plan = costs._jdf.queryExecution().sparkPlan().toString().splitlines()
    return [line for line in plan if "BroadcastHashJoin" in line]


def test_price_lookup_stays_where_its_rows_are(sent_whole):
    assert not [join for join in sent_whole if "material" in join and "BuildLeft" in join]


def test_years_of_files_stay_where_they_are(sent_whole):
    assert not [join for join in sent_whole if "filename" in join]


def test_switch_price_restates_masses(spark):
    folder = write_tables(spark, {
        "farm_sites": [(1, "aa", "hill", "41001", "HAY", "10", "[acr_us]", "aa/farms.csv")],
        "schedule_entries": [
            ("aa/hill/schedule.csv", dt.date(2010, 1, 1), "1 mon", "plough", 2.0, "[ston_us]"), ("aa/hill/schedule.csv", dt.date(2010, 2, 1), None, "reap", 2000.0, "[lb_av]"),
            ("aa/hill/schedule.csv", dt.date(2010, 2, 1), None, "reap", 3.0, "[bu_us]"), ("aa/hill/schedule.csv", dt.date(2010, 2, 1), None, "reap", 3.0, None),
            ("aa/hill/schedule.csv", None, None, "reap", 50.0, "[ston_av]"),
        ],
        "operation_lines": [("aa/hill/operations.csv", "plough", "Diesel", 100.0, "[gal_us]", None)],
        "file_manifest": [("aa/p.csv", "prices", "US", 2009, None, "aa", "aa/price_lists.csv")],
        "price_quotes": [(1, "aa/p.csv", "Diesel", None, None, 3.0, "us$/[gal_us]", dt.datetime(2010, 1, 1))],
        "state_profiles": [state_row("Oregon", "41", "OR")],
    })
    (row,) = farm.farm_switch_price(spark, folder).collect()
    assert (row["cost_per_acre"], row["other_yield_rows"], row["crop_return"], row["switch_price"]) == (30.0, 2, None, None)
    assert row["yield_per_acre"] == pytest.approx(3.0) and row["break_even_price"] == pytest.approx(10.0)


def test_delivered_net_return(spark, scratch_dir):
    head = {
        "materials": "material,unit,class,description\nDiesel,[gal_us],fuel,\n", "material_requirements": "material,requires,amount,unit\n",
        "price_lists": "prices,location,year\np.csv,US,2009\n", "p": "material,price,unit\nDiesel,2.5,us$/[gal_us]\n",
        "farms": "farm,location,commodity,size,units\nhill,41001,hay,10,[acr_us]\nhill,41001,hay,99,[acr_us]\nvale,41001,hay,10,[acr_us]\n",
        "hill/schedule": "start,duration,phase,yield,units\n2013-05-01,1 mon,plough,2,[ston_av]\n",
        "hill/operations": "phase,material,amount,unit,note\nplough,Diesel,4,[gal_us],\nplough,Seed,4,[lb_av],\n",
    }
    files = [(f"aa/{name}.csv", text) for name, text in head.items()] + [(f"bb/{name}.csv", text) for name, text in head.items()]
    files.append(("bb/vale/schedule.csv", "start,duration,phase,yield,units\nsoon,,,,\n"))
    folder = write_tables(spark, {
        "state_profiles": [state_row("Oregon", "41", "OR")],
        "survey_records": [survey_row(
            year="2010", commodity_desc="HAY", statisticcat_desc="PRICE RECEIVED", agg_level_desc="STATE", state_fips_code="41", unit_desc="$ / TON",
            value="100", reference_period_desc="MARKETING YEAR",
        )],
    })
    spark.createDataFrame(files, "path string, content string").write.parquet(f"{folder}/delivered_files.parquet")
    out = f"{scratch_dir}/{uuid.uuid4().hex}"
    for _ in range(2):
        found = {r["farm"]: tuple(r)[1:] for r in farm.delivered_net_return(spark, folder, out).collect()}
        assert found == {"aa/hill": (2000.0, 10.0, 1990.0, 1, 1, 1), "aa/vale": (None, None, None, 0, 0, 0)}
    bad = spark.read.parquet(f"{out}/landed/bad_records").where("provenance is not null").collect()
    assert [(r["filename"], r["reason"]) for r in bad] == [("bb/vale/schedule.csv", "unreadable start")]
