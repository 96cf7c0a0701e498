"""Survey derivations on hand-built extracts: roll-ups, county prices, splits."""

import pytest

from cropcost.plans import survey
from tests.tables import survey_row, write_tables


def yield_row(label_parts, state, value, practice="ALL PRODUCTION PRACTICES", level="STATE", county="", asd="",
              unit="BU / ACRE", year="2010"):
    commodity, cls, util = label_parts
    return survey_row(year=year, commodity_desc=commodity, class_desc=cls, util_practice_desc=util,
                      statisticcat_desc="YIELD", unit_desc=unit, prodn_practice_desc=practice,
                      agg_level_desc=level, state_fips_code=state, county_code=county, asd_code=asd,
                      value=value)


def price_row(commodity, state, value, unit, year="2010", cls="ALL CLASSES"):
    return survey_row(year=year, commodity_desc=commodity, class_desc=cls, statisticcat_desc="PRICE RECEIVED",
                      unit_desc=unit, agg_level_desc="STATE", state_fips_code=state, value=value)


BEANS_DRY = ("BEANS", "DRY EDIBLE", "ALL UTILIZATION PRACTICES")
BEANS_DRY_CHICK = ("BEANS", "DRY EDIBLE, INCL CHICKPEAS", "ALL UTILIZATION PRACTICES")
HAY = ("HAY", "ALL CLASSES", "ALL UTILIZATION PRACTICES")
HAYLAGE = ("HAYLAGE", "ALL CLASSES", "ALL UTILIZATION PRACTICES")
ALFALFA = ("ALFALFA", "ALL CLASSES", "ALL UTILIZATION PRACTICES")


@pytest.fixture(scope="module")
def survey_dir(spark):
    # Survey rows made up for the test.
    rows = [
        # Two labels under BEANS in state 06.
        yield_row(BEANS_DRY, "06", "21.6", unit="CWT / ACRE"),
        yield_row(BEANS_DRY_CHICK, "06", "30.0", unit="CWT / ACRE"),
        # County 001 of district 10 reports its own yield; county 003 only area.
        yield_row(BEANS_DRY, "06", "25.0", level="COUNTY", county="001", asd="10", unit="CWT / ACRE"),
        survey_row(year="2010", commodity_desc="BEANS", class_desc="DRY EDIBLE", statisticcat_desc="AREA HARVESTED",
                   unit_desc="ACRES", agg_level_desc="COUNTY", state_fips_code="06", county_code="003",
                   asd_code="20", value="1,000"),
        yield_row(BEANS_DRY, "06", "19.0", level="AGRICULTURAL DISTRICT", asd="20", unit="CWT / ACRE"),
        # Suppressed and header-like rows never count.
        yield_row(BEANS_DRY, "06", "(D)", level="COUNTY", county="005", asd="10", unit="CWT / ACRE"),
        survey_row(year="year", commodity_desc="commodity_desc", statisticcat_desc="statisticcat_desc",
                   agg_level_desc="agg_level_desc", state_fips_code="state_fips_code", value="value"),
        # Prices: beans per cwt; hay per ton.
        price_row("BEANS", "06", "54.86", "$ / CWT"),
        price_row("HAY", "06", "150.00", "$ / TON"),
        # Haylage and alfalfa counties.
        yield_row(HAYLAGE, "06", "10.0", level="COUNTY", county="001", asd="10", unit="TONS / ACRE"),
        yield_row(ALFALFA, "06", "6.9", practice="IRRIGATED", unit="TONS / ACRE"),
        yield_row(ALFALFA, "06", "3.05", practice="NON-IRRIGATED", unit="TONS / ACRE"),
        yield_row(ALFALFA, "06", "5.0", unit="TONS / ACRE"),
        yield_row(ALFALFA, "06", "5.16", practice="IRRIGATED", level="COUNTY", county="001", asd="10",
                  unit="TONS / ACRE"),
        yield_row(ALFALFA, "06", "6.56", practice="IRRIGATED", level="COUNTY", county="003", asd="20",
                  unit="TONS / ACRE"),
        yield_row(ALFALFA, "06", "2.90", practice="NON-IRRIGATED", level="COUNTY", county="003", asd="20",
                  unit="TONS / ACRE"),
    ]
    return write_tables(spark, {"survey_records": rows})


def test_commodity_rollup_repeats_under_ancestors(spark, survey_dir):
    rows = {r.commodity: r for r in survey.commodity_rollup(spark, survey_dir).collect() if r.location == "06"}
    # The chickpea label lies under both 'BEANS' and 'BEANS, DRY EDIBLE'.
    assert rows["BEANS, DRY EDIBLE, INCL CHICKPEAS"].value == pytest.approx(30.0)
    assert rows["BEANS, DRY EDIBLE, INCL CHICKPEAS"].labels == 1
    assert rows["BEANS, DRY EDIBLE"].value == pytest.approx((21.6 + 30.0) / 2)
    assert rows["BEANS"].value == pytest.approx((21.6 + 30.0) / 2)
    assert rows["BEANS"].labels == 2


def test_county_yield_fallback_levels(spark, survey_dir):
    rows = {(r.commodity, r.fips): r for r in survey.county_yield_fallback(spark, survey_dir).collect()}
    own = rows[("BEANS, DRY EDIBLE", "06001")]
    assert (own["yield"], own.adc) == (pytest.approx(25.0), "06ag10")
    district = rows[("BEANS, DRY EDIBLE", "06003")]
    assert district["yield"] == pytest.approx(19.0)
    assert district.st_yield == pytest.approx(21.6)
    # County 005 only has a suppressed value, so it is not a surveyed county.
    assert ("BEANS, DRY EDIBLE", "06005") not in rows


def test_county_price_converts_and_falls_back(spark, survey_dir):
    rows = {(r.commodity, r.fips): r for r in survey.county_price(spark, survey_dir).collect()}
    beans = rows[("BEANS, DRY EDIBLE", "06001")]
    assert beans.source_commodity == "BEANS"
    assert beans.price == pytest.approx(54.86)
    haylage = rows[("HAYLAGE", "06001")]
    assert haylage.source_commodity == "HAY"
    assert haylage.price == pytest.approx(0.2 * 150.0)
    alfalfa = rows[("ALFALFA", "06001")]
    assert (alfalfa.price, alfalfa.status) == (None, "unpriced")
    revenue = {(r.commodity, r.fips): r for r in survey.county_revenue(spark, survey_dir).collect()}
    assert revenue[("HAYLAGE", "06001")].revenue_per_acre == pytest.approx(10.0 * 30.0)


def test_irrigation_yield_split_uses_state_ratio(spark, survey_dir):
    rows = {r.fips: r for r in survey.irrigation_yield_split(spark, survey_dir).collect() if r.commodity == "ALFALFA"}
    ratio = 3.05 / 6.9
    assert rows["06001"].ratio == pytest.approx(ratio)
    assert rows["06001"].dryland_yield == pytest.approx(5.16 * ratio)
    assert rows["06003"].dryland_yield == pytest.approx(2.90)


def test_commodity_matrix_round_trip(spark, survey_dir):
    from cropcost.operators import survey as ops

    wide = survey.commodity_matrix(spark, survey_dir)
    back = ops.matrix_to_long(wide, "fips", "label", "yield")
    fallback = survey.county_yield_fallback(spark, survey_dir)
    expected = {(r.fips, f"{r.commodity} | {r.unit}", r["yield"]) for r in fallback.collect()}
    assert {(r.fips, r.label, r["yield"]) for r in back.collect()} == expected


def test_summary_build_replaces_tables(spark, survey_dir, tmp_path):
    out = str(tmp_path / "summary")
    first = {r.table_name: r.rows for r in survey.survey_summary_build(spark, survey_dir, out).collect()}
    again = {r.table_name: r.rows for r in survey.survey_summary_build(spark, survey_dir, out).collect()}
    assert first == again
    assert first["harvest_summary"] == survey.harvest_summary(spark, survey_dir).count()
    assert first["county_yield_fallback"] == survey.county_yield_fallback(spark, survey_dir).count()
    assert set(first) == set(survey.SUMMARY_TABLES)
