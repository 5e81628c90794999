"""Shapes of text that parsers must refuse, and full case folding."""

from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_time, parse_trending_date
from trendlake.functions.numbers import parse_integer
from trendlake.functions.text import case_fold


def test_trailing_newline_is_another_shape(spark):
    row = spark.range(1).select(
        parse_integer(F.lit("123\n")), parse_trending_date(F.lit("20.01.02\n")),
        parse_publish_time(F.lit("2020-01-02T03:04:05Z\n")), parse_integer(F.lit("123"))).first()
    assert list(row) == [None, None, None, 123]


def test_case_fold_expands_and_merges_letters(spark):
    texts = spark.createDataFrame([("Straße", "STRASSE"), ("ΟΔΟΣ", "οδος")], "a string, b string")
    assert texts.where(case_fold(F.col("a")) == case_fold(F.col("b"))).count() == 2


def test_case_fold_equals_full_folding(spark):
    words = ["lıve", "LIVE", "ıI", "STRAẞE", "strasse", "İstanbul", "ΟΔΟΣ Σ", "ﬁn", "ŉ", "K", "ſ", "", "ı", None]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", case_fold(F.col("w")).alias("f")).collect()
    assert [r["f"] for r in rows] == [None if w is None else w.casefold() for w in words]
