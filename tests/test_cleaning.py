"""Cleaning steps against cross-check SQL on the test tables, plus scalar edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from trendlake.functions.dates import parse_publish_time, parse_trending_date
from trendlake.functions.numbers import parse_integer
from trendlake.functions.text import null_if_token, strip_ws
from trendlake.plans import cleaning as P
from trendlake.plans import cleaning_sql as S
from trendlake.plans.common import clean_rows

CASES = [
    (P.normalize_null_tokens, S.NORMALIZE_NULL_TOKENS_SQL),
    (P.dedupe_within_file, S.DEDUPE_WITHIN_FILE_SQL),
    (P.drop_missing_required, S.DROP_MISSING_REQUIRED_SQL),
    (P.parse_trending_date_report, S.PARSE_TRENDING_DATE_SQL),
    (P.parse_publish_time_report, S.PARSE_PUBLISH_TIME_SQL),
    (P.parse_counters_report, S.PARSE_COUNTERS_SQL),
    (P.drop_invalid_dates, S.DROP_INVALID_DATES_SQL),
    (P.strip_title_report, S.STRIP_TITLE_SQL),
    (P.fill_strip_description_report, S.FILL_STRIP_DESCRIPTION_SQL),
    (P.clean_trending_rows, S.CLEAN_TRENDING_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_check_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_same_rows(job(spark, d), d, sql) > 0


def _one(spark, expr, values, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {type_name}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_null_tokens(spark):
    got = _one(spark, null_if_token, ["NA", "null", "#N/A", "", "None", "na", " NA ", "x"])
    assert got == [None, None, None, None, "None", "na", " NA ", "x"]


def test_trending_date(spark):
    got = _one(spark, parse_trending_date, [
        "17.14.11", "17.4.1", "20.29.02", "68.01.01", "69.01.01", "20.1.2",
        "17.31.02", "17.11.14", "17.14.11x", " 17.14.11", "2017-11-14", "17.00.01", None,
    ])
    assert got == [
        dt.date(2017, 11, 14), dt.date(2017, 1, 4), dt.date(2020, 2, 29), dt.date(2068, 1, 1),
        dt.date(1969, 1, 1), dt.date(2020, 2, 1), None, None, None, None, None, None, None,
    ]


def test_publish_time(spark):
    got = _one(spark, parse_publish_time, [
        "2017-11-13T23:30:00-05:00", "2017-11-13T17:13:01.000Z", "2017-11-13 17:13:01",
        "2017-11-13", "2017-11-13T17:13:01.123456Z", "junk", "17:13:01", "11/13/2017",
        "2017-02-30T00:00:00Z", "2017-11-13T24:00:00Z", "2017-11-13T17:13:01.1234567Z", None,
    ])
    assert got == [
        dt.datetime(2017, 11, 14, 4, 30), dt.datetime(2017, 11, 13, 17, 13, 1),
        dt.datetime(2017, 11, 13, 17, 13, 1), dt.datetime(2017, 11, 13),
        dt.datetime(2017, 11, 13, 17, 13, 1, 123456), None, None, None, None, None, None, None,
    ]


def test_publish_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2017-11-13 17:13:01",)], "s string")
        micros = df.select(F.unix_micros(parse_publish_time(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2017, 11, 13, 17, 13, 1, tzinfo=dt.timezone.utc).timestamp()) * 10**6


def test_integers(spark):
    got = _one(spark, lambda c: parse_integer(c, "bigint"), [
        "123", "123.0", "123.", " 42 ", "-1", "+7", "1.5", "ten", "1e3", "", None,
        "99999999999999999999", "9223372036854775807",
    ])
    assert got == [123, 123, 123, 42, -1, 7, None, None, None, None, None, None, 9223372036854775807]
    assert _one(spark, lambda c: parse_integer(c, "int"), ["10.0", "-5", "3000000000"]) == [10, -5, None]


def test_strip(spark):
    got = _one(spark, strip_ws, ["\t Alpha\u00a0", "\u3000x y\r\n", "\u200bz\u200b", "  ", None])
    assert got == ["Alpha", "x y", "\u200bz\u200b", "", None]


def test_publish_time_extra_formats(spark):
    got = _one(spark, lambda c: parse_publish_time(c, ("dd/MM/yyyy", "HH:mm:ss dd.MM.yyyy")),
               ["13/11/2017", "17:13:01 13.11.2017", "2017-11-13T17:13:01Z", "junk"])
    assert got == [dt.datetime(2017, 11, 13), dt.datetime(2017, 11, 13, 17, 13, 1),
                   dt.datetime(2017, 11, 13, 17, 13, 1), None]


def _py_trending_date(s):
    import re as _re
    m = _re.fullmatch(r"([0-9]{2})\.([0-9]{1,2})\.([0-9]{1,2})", s or "")
    if not m:
        return None
    yy, day, month = (int(g) for g in m.groups())
    try:
        return dt.date(2000 + yy if yy < 69 else 1900 + yy, month, day)
    except ValueError:
        return None


def _py_integer(s, bits=64):
    import re as _re
    m = _re.fullmatch(r" *([+-]?[0-9]+)(?:\.0*)? *", s or "")
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def test_parsers_against_plain_python_on_random_text(spark):
    import random
    rng = random.Random(11)
    # Random short texts built from digits, dots, signs and spaces.
    alphabet = "0123456789.. +-x"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    texts += [f"{rng.randint(0, 99):02d}.{rng.randint(0, 32)}.{rng.randint(0, 13)}" for _ in range(2000)]
    texts += [str(rng.randint(-2 ** 70, 2 ** 70)) + rng.choice(["", ".0", ".00", " ", ".5"]) for _ in range(1000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(
        "s", parse_trending_date(F.col("s")).alias("d"),
        parse_integer(F.col("s"), "bigint").alias("b"), parse_integer(F.col("s"), "int").alias("i"),
    ).collect()
    for r in got:
        assert r.d == _py_trending_date(r.s), r.s
        assert r.b == _py_integer(r.s), r.s
        assert r.i == _py_integer(r.s, 32), r.s


def _py_publish_ts(s):
    import re as _re
    m = _re.fullmatch(
        r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?)?"
        r"(Z|[+-][0-9]{2}:[0-9]{2})?", s or "")
    if not m:
        return None
    y, mo, d, h, mi, se, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                        int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59 or (hh == 18 and mm > 0):
            return None
        t -= sign * dt.timedelta(hours=hh, minutes=mm)
    return t


def test_publish_time_against_plain_python_on_random_text(spark):
    import random
    rng = random.Random(3)

    def one():
        date = f"{rng.randint(1990, 2030)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        clock = rng.choice(["", f"{rng.choice('T ')}{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:"
                                f"{rng.randint(0, 61):02d}"])
        frac = rng.choice(["", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 8)))]) \
            if clock else ""
        zone = rng.choice(["", "Z", f"{rng.choice('+-')}{rng.randint(0, 19):02d}:{rng.choice([0, 30, 45, 60]):02d}"])
        text = date + clock + frac + zone
        return rng.choice([text, text, text, " " + text, text + "x", text.replace("-", "/")])

    texts = [one() for _ in range(5000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", parse_publish_time(F.col("s")).alias("t")).collect():
        assert r.t == _py_publish_ts(r.s), r.s


def test_strip_and_tags_against_plain_python_on_random_text(spark):
    import random
    from trendlake.functions.tags import tag_array
    from trendlake.functions.text import WHITESPACE
    rng = random.Random(9)
    pool = list(WHITESPACE) + ["​", "a", "B", "é", "ß", "İ", '"', "|", "x", "[none]", "Ω"]
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", strip_ws(F.col("s")).alias("st"), tag_array(F.col("s")).alias("tags")).collect()
    for r in rows:
        assert r.st == r.s.strip(), repr(r.s)
        want = []
        for piece in r.s.split("|"):
            tag = piece.strip('"').strip().lower()
            if tag and tag != "[none]" and tag not in want:
                want.append(tag)
        assert r.tags == want, repr(r.s)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_some_columns_equal_those_of_whole_clean_rows(spark, test_data_root, which):
    d = os.path.join(test_data_root, which)
    columns = ("source_file", "title", "publish_time", "views")
    some, whole = clean_rows(spark, d, *columns), clean_rows(spark, d).select(*columns)
    assert some.exceptAll(whole).count() == 0 and whole.exceptAll(some).count() == 0
    plan = clean_rows(spark, d, "channel_title", "views")._jdf.queryExecution().executedPlan().toString()
    assert all("description" not in line for line in plan.splitlines() if "hashpartitioning" in line)
