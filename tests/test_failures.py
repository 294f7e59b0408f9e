"""Origins of failures on small traces; every row is made up for the tests."""

from __future__ import annotations

from spanrows import span, spans_df

from tracelake.operators.failures import failure_origin

ERROR = "STATUS_CODE_ERROR"


def test_origins(spark):
    rows = [
        # a chain of a thousand failed spans below the root
        span("deep", "s0", None, "agent", 0, 5000, code=ERROR),
        *[span("deep", f"s{k}", f"s{k - 1}", f"step{k}", k, 5000 - k, code=ERROR, message=f"m{k}", attrs={"span.type": "TOOL"}) for k in range(1, 1001)],
        # the failed child that ended last counts, not the one without an end, nor the one below a success
        span("wide", "r", "", "agent", 0, 90, code=ERROR, message="root"),
        span("wide", "a", "r", "open", 1, None, code=ERROR),
        span("wide", "c", "r", "tie", 2, 50, code=ERROR, message="c"),
        span("wide", "b", "r", "tie", 2, 50, code=ERROR),
        span("wide", "b", "r", "tie", 2, 50, code=ERROR),
        span("wide", "ok", "r", "fine", 3, 80),
        span("wide", "x", "ok", "below", 3, 70, code=ERROR),
        span("alone", "r", None, "agent", 0, 9, code=ERROR, message="it was me"),
        span("alone", "p", "q", "lost", 0, 9, code=ERROR),
        span("alone", "q", "p", "circle", 0, 9, code=ERROR),
        span("fine", "r", None, "agent", 0, 9),
        span("fine", "x", "r", "tool", 0, 9, code=ERROR),
        span("", "r", None, "agent", 0, 9, code=ERROR),
    ]
    found = {r.trace_id: tuple(r)[1:] for r in failure_origin(spans_df(spark, rows)).collect()}
    assert found == {
        "deep": ("agent", "s1000", "step1000", "TOOL", "m1000", 1000),
        "wide": ("agent", "b", "tie", None, None, 1),
        "alone": ("agent", "r", "agent", None, "it was me", 0),
    }
