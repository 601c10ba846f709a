"""Runnable jobs over the hand-built tables, with results worked out by hand."""

from __future__ import annotations

from celltally import jobs

STAGED = [(202406, "ALFA", 3550308), (202407, "ALFA", 3550308), (202408, "BETA", 3303302), (202408, "BETA", 3304557), (202409, "ALFA", 9999999)]


def keys(df):
    return sorted((r.mesdatper, r.prestadora, r.codigo_ibge) for r in df.collect())


def test_global_max(spark, folder):
    assert [tuple(r) for r in jobs.global_max(spark, folder).collect()] == [(202409,)]


def test_join_scalar_bound_keeps_all_periods(spark, folder):
    assert keys(jobs.join_scalar_bound(spark, folder)) == STAGED


def test_filter_period_range_starts_in_july_2024(spark, folder):
    assert keys(jobs.filter_period_range(spark, folder)) == STAGED[1:]


def test_check_latest_period_agrees_only_when_published(spark, folder):
    # The latest staged month belongs to an unknown municipality, so it is not published.
    assert jobs.check_latest_period(spark, folder).count() == 1


def test_filter_not_null_drops_missing_generation(spark, folder):
    assert jobs.filter_not_null(spark, folder).count() == 10
