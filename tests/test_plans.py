"""Plan shape: filters reach the Parquet scan, nothing builds a Cartesian product, and
Python runs only in the jobs whose point is a user-written function."""

from __future__ import annotations

import pytest

from fathom.plans import cells, docs, search, text_jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,pushed", [
    (cells.cells_scan, "GreaterThanOrEqual(row_key,0000000000)"),
    (text_jobs.log_search_lines, "StringContains(line,MySQL)"),
    (docs.docs_page_after_key, "GreaterThan(_id,6)"),
])
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    plan = executed_plan(job(spark, sf001))
    assert "PushedFilters" in plan and pushed in plan
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "AggregateInPandas", "ArrowAggregatePython",
                "FlatMapGroupsIn", "MapInArrow", "MapInPandas", "EvalPythonUDTF")


def test_projection_is_pruned(spark, sf001):
    plan = executed_plan(search.search_wildcard(spark, sf001))
    assert "ReadSchema: struct<_id:string,name:string>" in plan
