"""Column expressions on odd inputs: day keys, calendar attributes, labels and repeatable draws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, date_key, iso_weekday, lateness_band, quarter_label, utc_date
from starmart.functions.draws import pick, uniform_cents, uniform_int
from starmart.functions.labels import COUNTRIES, canonical


def test_day_keys_round_trip_and_reject_impossible_days(spark):
    keys = [20200229, 20210229, 20241231, 19000101, 20230230, 123, -20200101, None, 99999999]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = dict((r["k"], r["d"]) for r in df.select("k", date_from_key(F.col("k")).alias("d")).collect())
    assert got[20200229] == dt.date(2020, 2, 29)
    assert got[19000101] == dt.date(1900, 1, 1)
    assert got[20241231] == dt.date(2024, 12, 31)
    for bad in (20210229, 20230230, 123, -20200101, None, 99999999):
        assert got[bad] is None
    back = df.where(F.col("k") == 20200229).select(date_key(date_from_key(F.col("k")))).first()[0]
    assert back == 20200229


def test_calendar_attributes_of_known_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2023, 10, 1),)], "d date")
    rows = df.select(iso_weekday(F.col("d")), quarter_label(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(1, "Q1"), (7, "Q4")]


def test_utc_date_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00+00:00' AS ts")
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_lateness_bands(spark):
    df = spark.createDataFrame([(d,) for d in (-3, 0, 1, 2, 7, 8, 30, 31, 90, 91, None)], "d int")
    assert [r[0] for r in df.select(lateness_band(F.col("d"))).collect()] == [
        "0-1", "0-1", "0-1", "2-7", "2-7", "8-30", "8-30", "31-90", "31-90", "over 90", "unknown",
    ]


def test_canonical_labels_ignore_case_and_outer_space(spark):
    raw = [" Germany", "germany\t", "GERMANY", "Germ any", "", None, "USA"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [r[0] for r in df.select(canonical(F.col("v"), COUNTRIES)).collect()]
    assert got == ["Germany", "Germany", "Germany", None, None, None, "USA"]


def test_draws_stay_in_range_and_repeat(spark):
    df = spark.range(0, 5000, 1, 3)
    out = df.select(
        uniform_int(1, "q", F.col("id"), 1, 10).alias("q"),
        uniform_cents(1, "a", F.col("id"), 20, 5000).alias("a"),
        pick(1, "c", F.col("id"), ["x", "y"]).alias("c"),
    ).collect()
    assert {r["q"] for r in out} == set(range(1, 11))
    assert all(20 <= float(r["a"]) <= 5000 for r in out)
    assert {r["c"] for r in out} == {"x", "y"}
    again = spark.range(0, 5000, 1, 5).select(uniform_int(1, "q", F.col("id"), 1, 10)).collect()
    assert [r[0] for r in again] == [r["q"] for r in out]
