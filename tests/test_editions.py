"""Named tables over editions, and stored farm documents; all rows are made up for the tests."""

import datetime as dt
import uuid

from cropcost.plans import survey
from cropcost.sources import editions
from tests.tables import survey_row, write_tables

ODD_TEXTS = [None, "", " outer ", 'a "quoted", one', '"', "two\nlines", "two\r\nlines", "\r", "\\", '\\"', "#x", ",", "null", "'"]


def test_values_survive_and_names_move(spark, scratch_dir):
    folder, database = f"{scratch_dir}/it's {uuid.uuid4().hex}", f"names_{uuid.uuid4().hex}"
    rows = [(text, i, i / 3, i % 2 == 0, text) for i, text in enumerate(ODD_TEXTS)] + [(None, None, None, None, None), ("", None, None, None, "")]
    schema = "a string, b int, c double, d boolean, `e f` string"
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(rows[:3], schema)
    for edition, frame in (("first", first), ("second", second)):
        editions.write_edition({"odd": frame}, f"{folder}/{edition}")
    for edition, expected in (("first", rows), ("second", rows[:3]), ("first", rows)):
        editions.point_tables(spark, {"odd": first}, f"{folder}/{edition}", database)
        read = spark.table(f"{database}.odd")
        assert read.dtypes == first.dtypes
        assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, expected))


def test_summary_editions(spark, scratch_dir):
    price = dict(commodity_desc="HAY", statisticcat_desc="PRICE RECEIVED", agg_level_desc="STATE", state_fips_code="41", unit_desc="$ / TON",
                 value="100", reference_period_desc="MARKETING YEAR")
    folder = write_tables(spark, {"survey_records": [survey_row(year=y, **price) for y in ("2009", "2010", "2011", "year")]})
    out, database = f"{scratch_dir}/{uuid.uuid4().hex}", f"names_{uuid.uuid4().hex}"
    for _ in range(2):
        found = {(r["edition"], r["table_name"]): r["rows"] for r in survey.external_summary_tables(spark, folder, out_dir=out, database=database).collect()}
        assert len(found) == 10 and found["first", "commodity_price"] == 2 and found["first", "commodity_harvest"] == 0
        assert found["full", "commodity_price"] == survey.survey_commodity_prices(spark, folder).count()
        assert spark.table(f"{database}.commodity_price").count() == found["full", "commodity_price"]
