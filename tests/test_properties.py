"""Operators against plain-Python brute force on random small inputs (hypothesis).

Each property draws keys from a tiny alphabet (so keys collide, including
null and the empty key), times from a narrow range (so they tie and cross
window and bucket edges) and random block and bucket sizes.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signalframe.operators import gain, phase
from signalframe.operators.lateness import readings_lateness
from tests.conftest import assert_same_rows, rows_of

POINTS = "seq long, key string, ts_ms long, value double"
CONTROLS = "seq long, key string, ts_ms long, amplitude double"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "", None])
times = st.integers(min_value=-2500, max_value=2500)
values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6), st.just(float("nan")))


@st.composite
def readings(draw, max_size=25):
    rows = draw(st.lists(st.tuples(keys, times, values), min_size=1, max_size=max_size))
    out, seq = [], 0
    for key, t, v in rows:
        out.append((seq, key, t, v))
        if draw(st.booleans()) and len(out) < 40:  # a repeated copy shares its seq
            out.append((seq, key, t, v))
        seq += draw(st.integers(min_value=1, max_value=3))
    return out


@SETTINGS
@given(rs=readings(), cs=st.lists(st.tuples(keys.filter(lambda k: k is not None), times,
                                            st.floats(min_value=-5, max_value=5)), max_size=12),
       run=st.sampled_from([2, 3, 1024]))
def test_gain_matches_brute_force(spark, rs, cs, run):
    controls = [(100 + i, k, t, a) for i, (k, t, a) in enumerate(cs)]
    got = rows_of(gain.amplify(spark.createDataFrame(rs, POINTS), spark.createDataFrame(controls, CONTROLS),
                               run=run, leaf_span=700).select("seq", "key", "ts_ms", "value", "amplitude"))
    want = []
    for seq, key, t, v in rs:
        eligible = [(ct, cseq, a) for cseq, ck, ct, a in controls if ck == key and key is not None and ct <= t]
        amp = max(eligible)[2] if eligible else 0.0
        want.append((seq, key, t, None if v is None else v * amp, amp))
    assert_same_rows(got, want, tol=1e-9)


@SETTINGS
@given(rs=readings(), block=st.integers(min_value=1, max_value=8))
def test_lateness_matches_brute_force(spark, rs, block):
    got = rows_of(readings_lateness(spark.createDataFrame(rs, POINTS), block_size=block)
                  .select("seq", "ts_ms", "watermark_ms", "late"))
    want = []
    for seq, _, t, _ in rs:
        earlier = [u for s, _, u, _ in rs if s < seq]
        wm = max(earlier) - 1000 if earlier else None
        start = t - (t % 1000)
        want.append((seq, t, wm, wm is not None and start + 999 <= wm))
    assert_same_rows(got, want, tol=0)


@SETTINGS
@given(rs=readings(), block=st.integers(min_value=1, max_value=8), n=st.integers(min_value=1, max_value=5))
def test_cycle_phase_matches_brute_force(spark, rs, block, n):
    got = rows_of(phase.cycle_phase(spark.createDataFrame(rs, POINTS), n=n, block_size=block)
                  .select("seq", "key", "value"))
    seen: dict = defaultdict(int)
    want = []
    for seq, key, _, _ in sorted(rs, key=lambda r: r[0]):
        want.append((seq, key, (seen[key] % n) / n))
        seen[key] += 1
    assert_same_rows(got, want, tol=0)
