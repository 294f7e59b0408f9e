"""Exact percentiles and latest-row selection against brute force, with odd rows."""

from __future__ import annotations

import math
import random

from tracelake.operators.relational import latest_rows, nearest_rank_percentiles
from pyspark.sql import functions as F


def nearest_rank(values, p):
    v = sorted(values)
    return v[max(math.ceil(p * len(v)), 1) - 1]


def test_percentiles_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(6):
        n = [1, 2, 7, 100, 2000, 5000][g]
        for _ in range(n):
            # Ties on purpose: few distinct values in some groups.
            v = float(rnd.randint(0, 5)) if g == 4 else rnd.gauss(0, 1000)
            rows.append((g, v))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.5, 0.9, 0.95, 0.99, 1.0]
    names = ["p50", "p90", "p95", "p99", "p100"]
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", probs, names, accuracy=100).collect()}
    for g in range(6):
        vals = [v for gg, v in rows if gg == g]
        for p, n in zip(probs, names):
            assert got[g][n] == nearest_rank(vals, p), (g, p)
    assert 9 not in got


def test_percentiles_null_group_key(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, v double")
    got = {r["g"]: r["p"] for r in nearest_rank_percentiles(df, ["g"], "v", [0.5], ["p"]).collect()}
    assert got == {None: 1.0, "a": 2.0}


def test_latest_rows_null_lowest(spark):
    df = spark.createDataFrame(
        [("k", 1, None, "a"), ("k", 1, 5, "b"), ("k", 0, 9, "c"), ("j", None, None, "d")],
        "key string, t int, e int, v string",
    )
    got = {r["key"]: r["v"] for r in latest_rows(df, ["key"], [F.col("t"), F.col("e")], ["v"]).collect()}
    assert got == {"k": "b", "j": "d"}


def test_possible_matches_misses_no_key_and_few_others_pass(spark):
    from tracelake.operators.relational import possible_matches

    rows = spark.range(20_000).selectExpr("cast(id as string) as k")
    found = possible_matches(rows, rows.where("k % 10 = 3"), "k")
    assert found.columns == ["k", "_possible"] and found.count() == 20_000
    assert found.where("k % 10 = 3 and _possible").count() == 2_000
    assert found.where("k % 10 <> 3 and _possible").count() < 100
    assert possible_matches(rows, rows.limit(0), "k").where("_possible").count() == 0
