"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from starmart.operators.ranking import top_k_per_group
from starmart.operators.selection import group_medians, kth_largest, top_k_total
from starmart.operators.versions import latest_by, version_history
from starmart.operators.summary import share_of_total


@pytest.mark.parametrize("k", [1, 2, 37, 500, 999, 1000])
def test_kth_largest_matches_sorting(spark, k):
    rng = random.Random(k)
    values = [Decimal(rng.randint(-500, 5000)) / 100 for _ in range(1000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    assert kth_largest(df, "v", k, buckets=8) == ordered[k - 1]
    assert top_k_total(df, "v", k) == sum(ordered[:k])


def test_kth_largest_with_many_ties_and_out_of_range(spark):
    df = spark.createDataFrame([(Decimal("5.00"),)] * 300 + [(Decimal("1.00"),)] * 10, "v decimal(18,2)")
    assert kth_largest(df, "v", 300, buckets=4) == Decimal("5.00")
    assert kth_largest(df, "v", 301, buckets=4) == Decimal("1.00")
    assert kth_largest(df, "v", 311) is None


@pytest.mark.parametrize("buckets", [2, 1024])
def test_group_medians_match_sorting(spark, buckets):
    rng = random.Random(buckets)
    groups = {
        "spread": [rng.randint(-10**6, 10**6) for _ in range(501)],
        "even": [rng.randint(0, 10**4) for _ in range(400)],
        "far apart": [1, 2, 3, 10**15],
        "ties": [5] * 90 + [7] * 90,
        "ties on one side": [5] * 91 + [7] * 89,
        "single": [-3],
        None: [4, 9, None],
        "no value": [None, None],
    }
    rows = [(g, None if v is None else Decimal(v) / 100) for g, values in groups.items() for v in values]
    rng.shuffle(rows)
    got = group_medians(spark.createDataFrame(rows, "g string, v decimal(18,2)"), "g", "v", buckets)
    assert got.columns == ["g", "value_count", "median"]
    want = {}
    for g, values in groups.items():
        known = [Decimal(v) / 100 for v in values if v is not None]
        want[g] = (len(known), float(statistics.median(known)) if known else None)
    assert {r.g: (r.value_count, r.median) for r in got.collect()} == want
    assert got.count() == len(groups)


def test_group_medians_of_doubles_and_of_no_rows(spark):
    rows = spark.createDataFrame([(1, 0.1), (1, 0.3), (1, 1e300), (2, -1e-300), (2, 1e-300)], "g int, v double")
    assert {r.g: r.median for r in group_medians(rows, "g", "v").collect()} == {1: 0.3, 2: 0.0}
    assert group_medians(rows.limit(0), "g", "v").collect() == []


def test_latest_by_picks_latest_and_keeps_nulls(spark):
    t = dt.datetime
    rows = [
        (1, "a", t(2020, 1, 1)),
        (1, None, t(2021, 1, 1)),
        (1, None, t(2021, 1, 1)),
        (2, "b", t(2020, 5, 1)),
        (3, "c", t(2019, 1, 1)),
        (3, "d", t(2022, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k long, v string, ts timestamp")
    got = sorted(tuple(r) for r in latest_by(df, "k", ["ts"]).collect())
    assert got == [(1, None, t(2021, 1, 1)), (2, "b", t(2020, 5, 1)), (3, "d", t(2022, 1, 1))]
    assert latest_by(df, "k", ["ts"]).columns == ["k", "v", "ts"]


def test_version_history_intervals(spark):
    t = dt.datetime
    rows = [(1, "x", t(2020, 1, 1)), (1, "x", t(2020, 1, 1)), (1, "y", t(2021, 1, 1)), (2, "z", t(2020, 1, 1))]
    df = spark.createDataFrame(rows, "k long, v string, ts timestamp")
    got = {
        (r["k"], r["ts"]): (r["valid_to"], r["is_current"], r["version_number"])
        for r in version_history(df, "k", "ts").collect()
    }
    assert got == {
        (1, t(2020, 1, 1)): (t(2021, 1, 1), False, 1),
        (1, t(2021, 1, 1)): (None, True, 2),
        (2, t(2020, 1, 1)): (None, True, 1),
    }


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), i, rng.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    from pyspark.sql import functions as F

    got = sorted(
        (r["g"] or "", r["rank"], r["id"])
        for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, tiebreak=["id"], buckets=5).collect()
    )
    want = []
    for g in ("a", "b", None):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want += [(g or "", i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_share_of_total_per_group_and_overall(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), (None, 2.0), (None, -2.0)], "g string, v double")
    overall = {tuple(r) for r in share_of_total(df, "v", "s").collect()}
    assert overall == {("x", 1.0, 0.25), ("x", 3.0, 0.75), (None, 2.0, 0.5), (None, -2.0, -0.5)}
    grouped = {tuple(r) for r in share_of_total(df, "v", "s", ["g"]).collect()}
    assert grouped == {("x", 1.0, 0.25), ("x", 3.0, 0.75), (None, 2.0, None), (None, -2.0, None)}
