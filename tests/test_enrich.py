"""Point-in-time lookups and the effect of a feature flag; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from spanrows import BASE_NS
from tracelake.operators.relational import in_force

START = dt.datetime.fromtimestamp(BASE_NS / 1e9, dt.timezone.utc)


def test_the_entry_in_force(spark):
    history = [("a", 10, 1, "x"), ("a", 20, 2, "y"), ("a", 20, 3, "z"), ("a", 20, 3, "z"), ("b", 5, 4, None)]
    rows = [("a", 9), ("a", 10), ("a", 19), ("a", 20), ("a", 99), ("b", 7), ("c", 7), (None, 7)]
    found = in_force(
        spark.createDataFrame(rows, "who string, at long"), spark.createDataFrame(history, "who string, since long, n long, what string"), ["who"], "at", "since", "n"
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(*r, w) for r, w in zip(rows, [None, "x", "x", "z", "z", None, None, None])], key=str)
