"""Generated daily-map documents: Spark's verdict and bars against the plain-Python rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybars.operators import payloads
from tests.doc_model import inspect as model_inspect

# Field values chosen to sit on the edges of the numeric and date rules.
price_values = st.one_of(
    st.sampled_from(["1.5", "+1.5", "-0.25", ".5", "7.", "1e3", " 1.5", "abc", "", "nan", "1000000000000",
                     "999999999999.9999994", "0.0000005", "12345678901234567890123456789012345678901"]),
    st.decimals(min_value=-10**6, max_value=10**6, places=7, allow_nan=False).map(str),
    st.integers(-10**6, 10**6),
    st.none(),
)
volume_values = st.one_of(
    st.sampled_from(["10", "+10", "-3", "1.5", "1e3", "", "99999999999999999999"]),
    st.integers(-10**6, 10**6).map(str),
    st.integers(0, 10**6),
    st.sampled_from([1.5, 2.0, 10**20]),
)
dates = st.sampled_from(["2026-04-24", "2026-4-24", "2026-02-30", "20260424", "2026-04-23"])


@st.composite
def documents(draw):
    n = draw(st.integers(0, 3))
    series = {}
    for _ in range(n):
        fields = {
            "1. open": draw(price_values),
            "2. high": draw(price_values),
            "3. low": draw(price_values),
            "4. close": draw(price_values),
            "5. volume": draw(volume_values),
        }
        if draw(st.booleans()) and draw(st.booleans()):
            fields.pop(draw(st.sampled_from(sorted(fields))))
        series[draw(dates)] = fields
    meta = {"2. Symbol": "X", "3. Last Refreshed": draw(dates)}
    if draw(st.integers(0, 9)) == 0:
        meta.pop("2. Symbol")
    return json.dumps({"Meta Data": meta, "Time Series (Daily)": series}).encode()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents(), min_size=1, max_size=6))
def test_generated_documents_follow_the_rules(spark, docs):
    rows = [(f"2026/04/24/T{i}.json", d) for i, d in enumerate(docs)]
    inspected = payloads.inspect_documents(spark.createDataFrame(rows, "blob_path string, content binary"))
    got = {r.blob_path: r.reason for r in inspected.collect()}
    bars = {}
    for r in payloads.accepted_bars(inspected).collect():
        bars.setdefault(r.blob_path, []).append((r.bar_date, r.open, r.high, r.low, r.close, r.volume))
    for path, content in rows:
        _, reason, _, want = model_inspect(path, content)
        assert got[path] == reason, (content, got[path], reason)
        if reason is None:
            assert sorted(bars.get(path, [])) == sorted(b[1:] for b in want), content
