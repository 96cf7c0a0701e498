"""Worked examples for budget costs, yield gaps, irrigation and fuel; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Row

from cropcost.operators import budget_docs, geography
from cropcost.plans import farm
from tests.tables import SCHEMAS, state_row, write_tables

DAY = dt.datetime(2020, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_default_budget_cost(spark):
    docs = [
        (1, "amounts", "Oregon", "Lentils", "default", "Seed", "lb", 10.0, DAY),
        (2, "amounts", "Oregon", "Lentils", "default", "Water", None, 3.0, DAY),
        (3, "amounts", "Oregon", "Lentils", "default", "Labor (Hand)", "h", 99.0, DAY),
        (4, "amounts", "Oregon", "Lentils", "default", "Twine", "m", 1.0, DAY),
        (5, "costs", "Oregon", None, "default", "Seed", "lb", 2.0, DAY),
        (6, "costs", "Oregon", None, "default", "Seed", "lb", 4.0, DAY),
        (7, "costs", "Oregon", None, "default", "Water", None, 5.0, DAY),
    ]
    sheet = spark.createDataFrame(
        [("Oregon", "Lentils", "hours", "2", "1"), ("Oregon", "Lentils", "", "50", "50"), ("Oregon", "Hay", "hours", "", "1")],
        "state string, crop string, info string, machine_h string, other_h string",
    )
    wages = spark.createDataFrame([("41001", 10.0), ("41003", 20.0), ("53001", 99.0)], "area_fips string, avg_hourly_pay double")
    states = table(spark, "state_profiles", [state_row("Oregon", "41", "OR")])
    rows = {r["crop"]: r for r in budget_docs.default_budget_cost(table(spark, "budget_docs", docs), sheet, wages, states).collect()}
    lentil = rows["Lentil"]
    assert (lentil["input_cost"], lentil["priced_lines"], lentil["unpriced_lines"]) == (45.0, 2, 1)
    assert lentil["labor_cost"] == pytest.approx(15 * 3.6) and lentil["total_cost"] == pytest.approx(99.0)
    assert (rows["Hay"]["input_cost"], rows["Hay"]["machine_hours"], rows["Hay"]["total_cost"]) == (0.0, None, None)


def test_irrigation_payback(spark):
    series = spark.createDataFrame(
        [("6001", 15.0, 10.0, 25.4), ("41001", 9.0, 10.0, 25.4)],
        "fips string, irrigated_yield double, nonirrigated_yield double, irrigation double",
    )
    prices = spark.createDataFrame([Row(material="Irrigation water", location="CA", unit="[acr_in_us]", price=p) for p in (3.0, 5.0)])
    states = table(spark, "state_profiles", [state_row("California", "6", "CA"), state_row("Oregon", "41", "OR")])
    rows = {r["fips"]: r for r in geography.irrigation_payback(series, prices, states).collect()}
    assert rows["06001"]["water_cost"] == pytest.approx(40.0) and rows["06001"]["break_even_price"] == pytest.approx(8.0)
    assert rows["41001"]["water_price"] is None and rows["41001"]["break_even_price"] is None


def test_farm_fuel_outlook(spark):
    folder = write_tables(spark, {
        "farm_sites": [(1, "aa", "hill", "41001", "HAY", "10", "[acr_us]", "aa/farms.csv"), (2, "aa", "vale", None, "HAY", None, None, "aa/farms.csv")],
        "operation_lines": [(f"aa/{f}/operations.csv", "plough", "Tractor", 20.0, "h", None) for f in ("hill", "vale")],
        "material_requirements": [("Tractor", "Equipment Fuel", 13.2, "[gal_us]/h", "aa", "aa/material_requirements.csv")],
        "state_profiles": [state_row("Oregon", "41", "OR", y2000_offroad=2.5)],
    })
    rows = {(r["farm"], r["year"]): r for r in farm.farm_fuel_outlook(spark, folder).collect()}
    assert len(rows) == 62
    last = rows["aa/hill", 2030]
    assert last["gallons"] == pytest.approx(264) and last["fuel_cost"] == pytest.approx(660) and last["fuel_cost_per_size"] == pytest.approx(66)
    assert rows["aa/vale", 2000]["gallons"] == pytest.approx(264) and rows["aa/vale", 2000]["fuel_cost"] is None
