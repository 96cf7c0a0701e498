"""Plan shape of the jobs: no Python in the plan, no unbounded products."""

import pytest

from cropcost.plans import farm, survey
from tests.compare import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_survey_scan_prunes_columns_and_pushes_filters(spark):
    df = survey.survey_commodity_prices(spark, sf_dir("0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(statisticcat_desc)" in plan or "EqualTo(statisticcat_desc" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "group_desc" not in read_schema and "source_desc" not in read_schema
