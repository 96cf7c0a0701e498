"""Survey jobs against their reference SQL, at two scales and on odd rows."""

import pytest

from cropcost.plans import reference_sql
from cropcost.plans import survey
from tests.compare import assert_same_rows, duckdb_for, odd_dir, sf_dir

JOBS = [
    "survey_commodity_prices",
    "survey_price_averages",
    "survey_quality_report",
    "survey_county_reach",
    "harvest_summary",
    "yield_by_irrigation",
    "irrigated_commodities",
    "commodity_coverage",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, where):
    data = sf_dir("0.01") if where == "sf0.01" else odd_dir()
    expected = duckdb_for(data).execute(reference_sql(name)).df()
    n = assert_same_rows(getattr(survey, name)(spark, data), expected)
    if where == "sf0.01":
        assert n > 0
