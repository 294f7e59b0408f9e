"""Small span tables built by the tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from tracelake import schemas

BASE_NS = 1_773_000_000_000_000_000


def span(trace, sid, parent, name, start_ms, end_ms, code="STATUS_CODE_OK", attrs=None, ingest_s=0, message=None):
    start = BASE_NS + int(start_ms * 1_000_000)
    end = None if end_ms is None else BASE_NS + int(end_ms * 1_000_000)
    t = dt.datetime.fromtimestamp(start // 1000 / 1e6, dt.timezone.utc)
    it = t + dt.timedelta(seconds=ingest_s)
    status = None if code is None else (code, message)
    return (trace, sid, parent, name, "SPAN_KIND_INTERNAL", start, end, t, status, attrs or {}, [], "exp", it, t.date())


def spans_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SPANS)
