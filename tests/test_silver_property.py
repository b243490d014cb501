"""Silver deduplication against a brute-force version on random small documents."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlake.plans import silver

from builders import doc, flow_docs, flow_hour, mix_docs, mix_hour, path

HOURS = [f"2026-09-01T0{h}:00:00.000Z" for h in range(3)]
ZONES = ["FR", "DE"]
PARTIES = ["BE", "A_B", "IT-NO"]
values = st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.5, 10.0]))

flow_hours = st.lists(
    st.tuples(
        st.sampled_from(HOURS),
        st.one_of(st.none(), st.dictionaries(st.sampled_from(PARTIES), values, max_size=3)),
        st.one_of(st.none(), st.dictionaries(st.sampled_from(PARTIES), values, max_size=3)),
    ),
    max_size=4,
)
flow_files = st.lists(st.tuples(st.sampled_from(ZONES), flow_hours), min_size=1, max_size=5)
mix_files = st.lists(
    st.tuples(st.sampled_from(ZONES), st.lists(st.tuples(st.sampled_from(HOURS), values, values), max_size=4)),
    min_size=1,
    max_size=5,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=flow_files)
def test_flows_keep_latest_non_null(spark, files):
    docs, expect = [], {}
    for i, (zone, hours) in enumerate(files):
        docs.append(doc(path("electricity_flows", f"{i:03d}"), zone, [flow_hour(h, imp, exp) for h, imp, exp in hours]))
        for h, imp, exp in hours:
            for direction, entries in (("import", imp), ("export", exp)):
                for party, v in (entries or {}).items():
                    if v is not None:
                        expect[(zone, h[:13], direction, party)] = v
    got = {
        (r.zone, r.datetime.strftime("%Y-%m-%dT%H"), r.direction, r.flow_zone): r.power_mw
        for r in silver.silver_flows(flow_docs(spark, docs)).collect()
    }
    assert got == expect


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=mix_files)
def test_mix_keeps_latest_whole_row(spark, files):
    docs, expect = [], {}
    for i, (zone, hours) in enumerate(files):
        docs.append(doc(path("electricity_mix", f"{i:03d}"), zone, [mix_hour(h, nuclear=n, wind=w) for h, n, w in hours]))
        if not hours:
            expect[(zone, None)] = (None, None)
        for h, n, w in hours:
            expect[(zone, h[:13])] = (n, w)
    got = {
        (r.zone, r.datetime.strftime("%Y-%m-%dT%H") if r.datetime else None): (r.nuclear, r.wind)
        for r in silver.silver_mix(mix_docs(spark, docs)).collect()
    }
    assert got == expect
