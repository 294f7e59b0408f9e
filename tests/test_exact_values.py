"""Times at the edge of a microsecond or day, and metric points that lie close together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tracelake.functions.columns import nanos_to_day, nanos_to_timestamp
from tracelake.operators.metrics import distinct_points


def test_nanoseconds_are_cut_exactly(spark):
    midnight = 1_773_100_800_000_000_000  # 2026-03-10
    rows = spark.createDataFrame([(midnight - 1,), (midnight,), (midnight + 1999,), (midnight + 2000,)], "n long")
    found = rows.orderBy("n").select(F.unix_micros(nanos_to_timestamp("n")), nanos_to_day("n")).collect()
    us, day = midnight // 1000, dt.date(2026, 3, 10)
    assert [tuple(r) for r in found] == [(us - 1, day - dt.timedelta(1)), (us, day), (us + 1, day), (us + 2, day)]


def test_points_300_microseconds_apart_both_count(spark):
    point = "select timestamp_micros(1773100800000{}) as time, 1.0D as value, map({}) as attributes"
    rows = [point.format("000", "'a', '1', 'b', '2'"), point.format("000", "'b', '2', 'a', '1'"), point.format("300", "'a', '1', 'b', '2'")]
    assert distinct_points(spark.sql(" union all ".join(rows))).count() == 2
