"""Scalar expressions on hand-picked cases, including the dirty ones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from celltally import functions as fn


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def results(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_trim_text_strips_unicode_spaces_not_tabs(spark):
    df = one_column(spark, [" a ", "\ta\t", " a b ", " x　", None])
    assert results(df, fn.trim_text("v")) == ["a", "\ta\t", "a b", "x", None]


def test_upper_label_full_unicode(spark):
    df = one_column(spark, [" ômega ", " alfa", "serra verde comunicações"])
    assert results(df, fn.upper_label("v")) == ["ÔMEGA", "ALFA", "SERRA VERDE COMUNICAÇÕES"]


def test_replace_text_is_literal_and_case_sensitive(spark):
    df = one_column(spark, ["Telefonia Móvel", " Telefonia Móvel", "Telefonia Movel", None])
    assert results(df, fn.replace_text("v", "Telefonia Móvel", "SMP")) == ["SMP", " SMP", "Telefonia Movel", None]


def test_parse_decimal_comma(spark):
    df = one_column(spark, ["98,5", "1.234,5", "1d", "80", " 87,5 ", "NaN", "nan", "n/d", "-", "", None, "-1,5e2"])
    got = results(df, fn.parse_decimal_comma("v"))
    assert got[:5] == [98.5, None, None, 80.0, 87.5]
    assert got[5] != got[5] and got[6] != got[6]  # NaN
    assert got[7:] == [None, None, None, None, -150.0]


def test_try_cast_int_rounds_half_away_from_zero(spark):
    df = one_column(spark, ["108.5", "1.234", "1,5", "3000000000", "-108.5", "-", "", " 12 ", "0.113", None])
    assert results(df, fn.try_cast_int("v")) == [109, 1, None, None, -109, None, None, None, 0, None]


def test_cast_int_is_strict(spark):
    ok = one_column(spark, [11, None, -5], "bigint")
    assert results(ok, fn.cast_int("v")) == [11, None, -5]
    bad = one_column(spark, [3_000_000_000], "bigint")
    with pytest.raises(Exception):
        bad.select(fn.cast_int("v")).collect()


def test_cast_long_reads_padded_text(spark):
    df = one_column(spark, ["007", "7", "000001030000015", None])
    assert results(df, fn.cast_long("v")) == [7, 7, 1030000015, None]
    with pytest.raises(Exception):
        one_column(spark, ["x"]).select(fn.cast_long("v")).collect()


def test_period_key(spark):
    df = spark.createDataFrame([(2024, 7), (2024, None), (None, 7), (2024, 12)], "y bigint, m bigint")
    assert [r[0] for r in df.select(fn.period_key("y", "m")).collect()] == [202407, 2024, 7, 202412]
    both_null = spark.createDataFrame([(None, None)], "y bigint, m bigint")
    with pytest.raises(Exception):
        both_null.select(fn.period_key("y", "m")).collect()


def test_parse_date_dmy(spark):
    df = one_column(spark, ["1/2/2020", "01/02/2020", " 01/02/2020 ", "31/02/2020", "01/02/2020 10:00", "2020-02-01", "1/2/20", None])
    d = datetime.date(2020, 2, 1)
    assert results(df, fn.parse_date_dmy("v")) == [d, d, d, None, None, None, None, None]


def test_least_of_skips_nulls(spark):
    df = spark.createDataFrame([(109, None, None, None), (None, None, None, None), (200, 150, None, 300)], "a int, b int, c int, d int")
    assert results(df, fn.least_of("a", "b", "c", "d")) == [109, None, 150]


def test_flags_never_null(spark):
    df = one_column(spark, [3550308, 3518800, None], "int")
    assert results(df, fn.flag_in_list("v", fn.CAPITAL_CODES)) == ["SIM", "NÃO", "NÃO"]
    counts = one_column(spark, [109, 108, None], "int")
    assert results(counts, fn.flag_threshold("v")) == [1, 0, 0]


def test_coalesce_default(spark):
    df = one_column(spark, [3, None], "bigint")
    assert results(df, fn.coalesce_default("v", -1)) == [3, -1]


def test_cast_text_has_no_padding(spark):
    df = one_column(spark, [1030000015, None, -7], "bigint")
    assert results(df, fn.cast_text(F.col("v"))) == ["1030000015", None, "-7"]


def test_counts_beyond_32_bits_are_null(spark):
    texts = ["9223372036854775807.5", "99999999999999999999", "2147483647.4", "2147483647.5", "-2147483648.4", "-2147483648.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(fn.try_cast_int("t")).collect()] == [None, None, 2**31 - 1, None, -(2**31), None]
