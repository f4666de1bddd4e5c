"""Random series: Spark's features against a plain-Python statement of the formulas."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybars.operators import features
from daybars.schemas import BRONZE

closes = st.one_of(st.none(), st.integers(0, 5000).map(lambda c: Decimal(c) / 100))
volumes = st.one_of(st.none(), st.integers(0, 10**6))
series = st.lists(st.tuples(closes, volumes), min_size=1, max_size=70)


def _mean(values):
    values = [v for v in values if v is not None]
    return None if not values else Fraction(sum(values)) / len(values)


def _stdev(values):
    values = [v for v in values if v is not None]
    if len(values) < 2:
        return None
    m = sum(values) / len(values)
    return math.sqrt(sum((v - m) ** 2 for v in values) / (len(values) - 1))


def expected(rows):
    out = []
    cl = [None if c is None else Fraction(c) for c, _ in rows]
    for i, (c, v) in enumerate(rows):
        r1 = [ret_at(cl, j, 1) for j in range(max(0, i - 19), i + 1)]
        gains = [max(ret_at(cl, j, 1) or 0.0, 0.0) for j in range(max(0, i - 13), i + 1)]
        losses = [max(-(ret_at(cl, j, 1) or 0.0), 0.0) for j in range(max(0, i - 13), i + 1)]
        g, l = sum(gains) / len(gains), sum(losses) / len(losses)
        vol_mean = _mean([rows[j][1] for j in range(max(0, i - 19), i + 1)])
        ratio = None if v is None or vol_mean in (None, 0) else float(Fraction(v) / vol_mean)
        out.append({
            "return_1d": ret_at(cl, i, 1), "return_5d": ret_at(cl, i, 5), "return_20d": ret_at(cl, i, 20),
            **{f"ma_{n}d": (lambda m: None if m is None else float(m))(_mean(cl[max(0, i - n + 1): i + 1])) for n in (5, 20, 50)},
            "volatility_20d": _stdev(r1),
            "volume_ratio_20d": ratio,
            "rsi_14": 100.0 if l == 0 else 100.0 - 100.0 / (1.0 + g / l),
        })
    return out


def ret_at(cl, j, n):
    if j < n or cl[j] is None or cl[j - n] is None or cl[j - n] == 0:
        return None
    return float((cl[j] - cl[j - n]) / cl[j - n])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series)
def test_features_match_formulas(spark, rows):
    start = dt.date(2020, 1, 1)
    data = [("T", start + dt.timedelta(days=2 * i), None, None, None, c, v, "alpha_vantage", dt.datetime(2021, 1, 1))
            for i, (c, v) in enumerate(rows)]
    got = features.gold_features(spark.createDataFrame(data, BRONZE)).orderBy("bar_date").collect()
    for g, want in zip(got, expected(rows)):
        for name, value in want.items():
            if value is None:
                assert g[name] is None, (name, g)
            else:
                assert g[name] is not None and math.isclose(g[name], value, rel_tol=1e-9, abs_tol=1e-9), (name, g[name], value)
