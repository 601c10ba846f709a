"""Checks and the dependency-ordered build on the hand-built tables."""

from __future__ import annotations

from celltally.operators import checks
from celltally.plans import warehouse


def test_suite_has_23_rules():
    assert len(warehouse.RULES) == 23


def test_check_suite_counts(golden, tmp_path):
    out = {(r.model, r.column_name, r.check_name): r.failures
           for r in warehouse.check_suite(warehouse.Models(golden, reuse=False).all()).collect()}
    assert len(out) == 23
    failing = {k: v for k, v in out.items() if v}
    assert failing == {
        ("indicators_by_city", "cn", "not_null"): 1,
        ("indicators_by_city", "mesdatper", "latest_period"): 1,
    }


def test_build_skips_nothing_when_staging_passes(spark, golden, tmp_path):
    out = warehouse.build_warehouse(spark, golden, str(tmp_path / "tables")).collect()
    status = {(r.model, r.column_name, r.check_name): r.status for r in out}
    assert status[("indicators_by_city", "cn", "not_null")] == "fail"
    assert status[("stations_by_city", "capital", "not_null")] == "pass"
    assert spark.table("indicators_by_city").count() == 3


def test_build_skips_downstream_of_failed_check(spark, golden, tmp_path):
    dup = golden.municipalities.unionByName(golden.municipalities.limit(1))
    broken = warehouse.RawTables(dup, golden.area_codes, golden.stations, golden.indicators)
    out = warehouse.build_warehouse(spark, broken, str(tmp_path / "tables")).collect()
    status = {(r.model, r.column_name, r.check_name): (r.status, r.failures) for r in out}
    assert status[("stage_municipalities", "cod_ibge", "unique")] == ("fail", 1)
    assert all(s == ("skipped", None) for (m, _, _), s in status.items() if m in warehouse.STATION_MARTS)
    assert status[("indicators_by_city", "mesdatper", "latest_period")] == ("skipped", None)
    assert status[("stage_stations", "prestadora", "not_null")] == ("pass", 0)


def test_latest_period_check(spark):
    empty = spark.createDataFrame([], "mesdatper int")
    some = spark.createDataFrame([(202408,), (202409,)], "mesdatper int")
    assert checks.check_latest_period(empty, empty, "mesdatper").count() == 0
    assert checks.check_latest_period(empty, some, "mesdatper").collect()[0].asDict() == {
        "model_max": None, "source_max": 202409,
    }
    assert checks.check_latest_period(some, some, "mesdatper").count() == 0


def test_check_not_null_reports_each_failed_column(spark):
    df = spark.createDataFrame([(1, None, None), (2, "A", "9"), (3, None, "8")], "k int, a string, b string")
    got = sorted(tuple(r) for r in checks.check_not_null(df, ["a", "b"], ["k"]).collect())
    assert got == [("a", 1), ("a", 3), ("b", 1)]


def test_check_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "c int")
    assert [tuple(r) for r in checks.check_unique(df, "c").collect()] == [(1, 2)]


def test_run_models_publishes_views_and_a_table(spark, golden, tmp_path):
    out = {r.model: (r.kind, r.rows) for r in warehouse.run_models(spark, golden, str(tmp_path / "t")).collect()}
    assert out["indicators_by_city"] == ("table", 3)
    assert out["stations_by_city"] == ("view", 6)
    assert spark.sql("SELECT count(*) FROM stage_area_codes").first()[0] == 4
    assert spark.catalog.getTable("indicators_by_city").tableType == "EXTERNAL"


def test_models_outlast_the_session_that_built_them(spark, golden, tmp_path):
    warehouse.publish_all(spark, golden, str(tmp_path / "t"))
    later = spark.newSession()
    for name in warehouse.MODELS:
        assert later.table(name).count() == spark.table(name).count()
        assert later.catalog.getTable(name).tableType == ("EXTERNAL" if name == "indicators_by_city" else "VIEW")


def test_profile_counts_what_is_stored(spark, golden, tmp_path):
    found = {(r.model, r.column_name): tuple(r)[2:] for r in warehouse.profile_models(spark, golden, str(tmp_path / "t")).collect()}
    assert len(found) == sum(len(spark.table(name).columns) for name in warehouse.MODELS)
    for name in warehouse.MODELS:
        table = spark.table(name)
        rows = table.collect()
        for i, field in enumerate(table.schema.fields):
            known = [str(r[i]) for r in rows if r[i] is not None]
            expected = (i + 1, field.dataType.simpleString(), len(rows), len(rows) - len(known), len(set(known)))
            assert found[name, field.name] == expected
