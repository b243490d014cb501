"""Response triage against Python's strict JSON parser on random bodies.

Every body here is made up for the test, many of them deliberately broken.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlake.sources import responses

objects = st.fixed_dictionaries(
    {"zone": st.sampled_from(["FR", "IT-NO", "Ø"])},
    optional={"history": st.one_of(st.lists(st.fixed_dictionaries({"v": st.integers(0, 9)}), max_size=2), st.none(), st.just({"x": 1})),
              "n": st.one_of(st.integers(-5, 5), st.floats(allow_nan=False, allow_infinity=False, width=32))},
).map(json.dumps)
tails = st.sampled_from(["", " ", "\n", " x", "}", "]", ', "k": 1', "{}", ",[]"])
heads = st.sampled_from(["", " ", "﻿", "﻿ ", "\t\n"])
bodies = st.one_of(
    st.tuples(heads, objects, tails).map("".join),
    st.sampled_from(["", "   ", "[1, 2]", "null", "<html>x</html>", '{"history": [', "﻿﻿{}"]),
)


def expected(body: str | None) -> str | None:
    if body is None or body.strip(" \t\n\r") == "":
        return "empty_body"
    text = body[1:] if body.startswith("﻿") else body
    try:
        value = json.loads(text.strip(" \t\n\r"))
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_json"
    if not isinstance(value.get("history"), list):
        return "no_history"
    return None


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=st.lists(bodies, min_size=1, max_size=12))
def test_triage_matches_strict_parser(spark, batch):
    t = dt.datetime(2026, 9, 1)
    rows = [(i, 1, "electricity_mix", "FR", t, "u", 200, None, b) for i, b in enumerate(batch)]
    df = spark.createDataFrame(
        rows,
        "response_id bigint, run_id bigint, signal string, zone string, requested_at timestamp, "
        "source_url string, status int, content_type string, body string",
    )
    got = {r.response_id: r.reason for r in responses.triage(df).report.collect()}
    assert got == {i: expected(b) for i, b in enumerate(batch)}
