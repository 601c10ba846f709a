"""Physical plans have the intended shape: bounded dimensions broadcast,
raw filters and column pruning at the scan, no Python in relational jobs."""

from __future__ import annotations

import pytest

from celltally import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["stations_national", "stations_by_state", "stations_by_city", "stage_indicators", "check_suite"]
)
def test_relational_jobs_stay_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["stations_by_state", "stations_by_city", "join_inner", "join_left"])
def test_dimension_joins_broadcast(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_mobile_filter_reaches_the_scan(spark, sf001):
    df = jobs.filter_equals(spark, sf001)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(servico), IsNotNull(tipo), EqualTo(servico,Telefonia Móvel)" in text


def test_station_marts_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.stations_by_city(spark, sf001))
    assert "ReadSchema: struct<codigo_ibge:bigint,empresa_estacao:string,numero_estacao:bigint,geracao:string>" in text


def test_scalar_bound_is_a_subquery_not_a_join(spark, sf001):
    text = plan_text(jobs.join_scalar_bound(spark, sf001))
    assert "Subquery" in text or "ScalarSubquery" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
