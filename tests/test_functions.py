"""Scalar expressions on small rows built here, including nulls and edge values."""

import datetime as dt

from pyspark.sql import functions as F

from regweave.functions import (WHITESPACE, days_to_years, decode, flag_by_prefix, format_id, id_number,
                                null_sentinel, null_tokens, parse_decimal, parse_timestamp, prefixed_id,
                                round_half_even, stamp_version, strip, years_between)


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_strip_removes_unicode_white_space_only_at_ends(spark):
    text = "　\t a b   "
    assert one(spark, strip("x"), text) == "a b"
    assert one(spark, strip("x"), WHITESPACE) == ""
    assert one(spark, strip("x"), None) is None
    assert one(spark, strip(strip("x")), text) == "a b"


def test_strip_removes_white_space_at_one_end(spark):
    texts = [pad for text in ("No", "é", "x\x7f", "a b") for space in WHITESPACE for pad in (space * 2 + text, text + space)]
    rows = spark.createDataFrame([(text,) for text in texts], "x string").select("x", strip("x").alias("stripped")).collect()
    assert len(rows) == len(texts) and all(row.stripped == row.x.strip() for row in rows)


def test_round_half_even_matches_ieee_rint(spark):
    rows = spark.createDataFrame([(0.25,), (0.75,), (-0.04,), (None,), (2.35,)], "x double")
    got = [r["y"] for r in rows.select(round_half_even("x").alias("y")).collect()]
    assert got[:4] == [0.2, 0.8, 0.0, None]
    assert str(got[2]) == "0.0"  # negative zero is cleared
    assert got[4] == round(2.35 * 10) / 10


def test_days_to_years_keeps_negatives(spark):
    rows = spark.createDataFrame([(3650.0,), (-365.0,), (None,)], "x double")
    assert [r["y"] for r in rows.select(days_to_years("x").alias("y")).collect()] == [10.0, -1.0, None]


def test_years_between_reversed_intervals(spark):
    base = dt.datetime(2015, 1, 20)
    rows = spark.createDataFrame([(base - dt.timedelta(days=18), base), (base - dt.timedelta(days=19), base),
                                  (dt.datetime(2017, 4, 3), base), (None, base)], "later timestamp, earlier timestamp")
    got = [r["y"] for r in rows.select(years_between("later", "earlier").alias("y")).collect()]
    assert got == [0.0, None, 2.2, None]


def test_format_id_pads_and_never_truncates(spark):
    rows = spark.createDataFrame([(7,), (1234567,), (None,)], "n long")
    assert [r["y"] for r in rows.select(format_id("n", "REG_P").alias("y")).collect()] == [
        "REG_P000007", "REG_P1234567", None]


def test_id_number_requires_exact_prefix_and_digits(spark):
    rows = spark.createDataFrame([("REG_P000123",), ("REG_P12a",), ("XREG_P1",), ("REG_P",), (None,)], "x string")
    assert [r["y"] for r in rows.select(id_number("x", "REG_P").alias("y")).collect()] == [123, None, None, None, None]


def test_missing_tokens_and_sentinel(spark):
    rows = spark.createDataFrame([("NA",), (" NA",), ("Null",), ("null",), ("",), ("007",), (None,)], "x string")
    tok = [r["y"] for r in rows.select(null_tokens("x").alias("y")).collect()]
    assert tok == [None, " NA", "Null", None, None, "007", None]
    sen = [r["y"] for r in rows.select(null_sentinel("x").alias("y")).collect()]
    assert sen == ["NA", " NA", None, "null", "", "007", None]


def test_parse_timestamp_strict_layouts(spark):
    rows = spark.createDataFrame([("2015-01-20",), ("01/20/2015",), (" 2015-01-20 10:11:12 ",), ("2019-13-45",),
                                  ("00/00/0000",), ("2015-1-2",), ("unknown",), (None,)], "x string")
    got = [r["y"] for r in rows.select(parse_timestamp("x").alias("y")).collect()]
    assert got[0] == dt.datetime(2015, 1, 20) and got[1] == dt.datetime(2015, 1, 20)
    assert got[2] == dt.datetime(2015, 1, 20, 10, 11, 12)
    assert got[3:] == [None] * 5


def test_parse_decimal(spark):
    rows = spark.createDataFrame([(" 3.250",), ("4",), ("-1e2",), ("unk",), ("",), ("4.",), (None,)], "x string")
    assert [r["y"] for r in rows.select(parse_decimal("x").alias("y")).collect()] == [3.25, 4.0, -100.0, None, None,
                                                                                       None, None]


def test_decode_with_null_label(spark):
    rows = spark.createDataFrame([("0",), ("1",), (None,), ("2",), (" 0",)], "x string")
    got = [r["y"] for r in rows.select(decode("x", {"0": "Dead", "1": "Alive"}, "Unknown").alias("y")).collect()]
    assert got == ["Dead", "Alive", "Unknown", None, None]


def test_flag_by_prefix_is_literal(spark):
    rows = spark.createDataFrame([("SITEA_1",), ("SITEAX2",), ("sitea_3",), (None,)], "x string")
    flag, count = flag_by_prefix("x", "SITEA_")
    got = [(r["f"], r["n"]) for r in rows.select(flag.alias("f"), count.alias("n")).collect()]
    assert got == [("Yes", 1), ("No", 0), ("No", 0), ("No", 0)]


def test_prefixed_id_and_version(spark):
    assert one(spark, prefixed_id("x", "REG_GCT_"), "000000017") == "REG_GCT_000000017"
    assert one(spark, prefixed_id("x", "REG_GCT_"), None) is None
    assert one(spark, stamp_version("reg_v", dt.date(2026, 3, 5)), "a") == "reg_v20260305"
    assert one(spark, F.lit(1), "a") == 1
