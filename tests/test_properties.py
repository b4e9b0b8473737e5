"""Property tests: operators against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.asof import asof_latest, previous_in_order
from quarry.operators.firsts import first_by, latest_by
from quarry.operators.pivots import pivot_report, share_of_total

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2024, 1, 1)

keys = st.sampled_from(["a", "A", "b", None])
rows = st.lists(
    st.tuples(keys, st.integers(0, 5), st.integers(-50, 50), st.sampled_from(["F", "O", None])),
    min_size=0, max_size=30,
)


@SETTINGS
@given(rows, st.integers(1, 5))
def test_first_by_matches_brute_force(spark, data, parts):
    df = spark.createDataFrame(data, "k string, seq int, v int, s string").repartition(parts)
    got = {(r.k.lower() if r.k else None): (r.seq, r.v, r.s)
           for r in first_by(df, [F.lower("k")], ["seq", "v"]).collect()}
    want = {}
    for k, seq, v, s in data:
        key = k.lower() if k else None
        cand = (seq, v, s)
        if key not in want or (seq, v, s or "") < (want[key][0], want[key][1], want[key][2] or ""):
            want[key] = cand
    assert set(got) == set(want)
    for key in want:
        assert got[key][:2] == want[key][:2]
    # Running it again on its own output changes nothing.
    again = first_by(first_by(df, [F.lower("k")], ["seq", "v"]), [F.lower("k")], ["seq", "v"])
    assert again.count() == len(want)


@SETTINGS
@given(rows)
def test_pivot_cells_add_up_and_shares_sum_to_one(spark, data):
    df = spark.createDataFrame(data, "k string, seq int, v int, s string")
    report = pivot_report(df, ["k"], "s", ["F", "O"], "v", "sum", ["f", "o"], total="t")
    for r in report.collect():
        cells = [x for x in (r.f, r.o) if x is not None]
        others = sum(v for k, _, v, s in data if k == r.k and s not in ("F", "O"))
        assert sum(cells) + others == r.t
    shares = share_of_total(report, "t").collect()
    grand = sum(r.t for r in shares if r.t is not None)
    if grand != 0:
        assert abs(sum(r.share for r in shares if r.share is not None) - 1.0) < 1e-9


events = st.lists(
    st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 72 * 60), st.integers(0, 1000)),
    min_size=0, max_size=25, unique_by=lambda t: (t[0], t[1], t[2]),
)


@SETTINGS
@given(events, events)
def test_asof_matches_brute_force(spark, lefts, rights):
    left = spark.createDataFrame(
        [(i, k, BASE + dt.timedelta(minutes=m)) for i, (k, m, _) in enumerate(lefts)],
        "id int, k string, t timestamp_ntz")
    right = spark.createDataFrame(
        [(k, BASE + dt.timedelta(minutes=m), v) for k, m, v in rights],
        "k string, rt timestamp_ntz, v int")
    got = {r.id: (r.match.v if r.match else None)
           for r in asof_latest(left, right, "k", "t", "rt", ["v"]).collect()}
    for i, (k, m, _) in enumerate(lefts):
        cands = [(rm, v) for rk, rm, v in rights if rk == k and rm <= m]
        assert got[i] == (max(cands)[1] if cands else None)


@SETTINGS
@given(events)
def test_previous_in_order_matches_brute_force(spark, data):
    df = spark.createDataFrame(
        [(k, BASE + dt.timedelta(minutes=m), v) for k, m, v in data],
        "k string, t timestamp_ntz, v int")
    got = {(r.k, r.t, r.v): (r.previous.v if r.previous else None)
           for r in previous_in_order(df, "k", ["t", "v"], ["v"]).collect()}
    for k, m, v in data:
        earlier = sorted((mm, vv) for kk, mm, vv in data if kk == k and (mm, vv) < (m, v))
        assert got[(k, BASE + dt.timedelta(minutes=m), v)] == (earlier[-1][1] if earlier else None)


@SETTINGS
@given(events)
def test_latest_by_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, m int, v int")
    got = {r.k: (r.m, r.v) for r in latest_by(df, ["k"], ["m", "v"]).collect()}
    want = {}
    for k, m, v in data:
        want[k] = max(want.get(k, (m, v)), (m, v))
    assert got == want


points = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3), st.integers(-3, 3), st.integers(0, 1)),
    min_size=1, max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(points, st.integers(1, 6))
def test_nearest_neighbours_with_ties(spark, data, k):
    from quarry.operators.knn import nearest_neighbours

    rows = [(f"p{i:03d}", [float(x), float(y), float(z)], g) for i, (x, y, z, g) in enumerate(data)]
    df = spark.createDataFrame(rows, "id string, scores array<double>, g int")
    seeds = df.select(F.col("id").alias("seed_id"), "scores", "g")
    got = nearest_neighbours(seeds, df, k, 3, group="g").collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.seed_id, r["rank"])):
        lists.setdefault(r.seed_id, []).append(r.id)
    for sid, vec, g in rows:
        cands = sorted(
            (sum((a - b) ** 2 for a, b in zip(vec, v)) ** 0.5, i) for i, v, gg in rows if gg == g
        )
        assert lists[sid] == [i for _, i in cands[:k]]


@SETTINGS
@given(st.lists(st.integers(0, 60), min_size=50, max_size=400), st.integers(1, 6))
def test_heavy_hitters_bound_with_small_summaries(spark, values, parts):
    from quarry.operators.sketches import heavy_hitters

    # Skewed labels: small numbers repeat often, so summaries must drop items.
    labels = [f"s{v % 7}" if v < 30 else f"rare{v}" for v in values]
    df = spark.createDataFrame([(x,) for x in labels], "label string").repartition(parts)
    eps = 0.05
    got = heavy_hitters(df, "label", 5, relative_error=eps).collect()
    n = len(labels)
    for r in got:
        true = labels.count(r.item)
        assert 0 <= true - r.est_count <= eps * n
    exact = sorted({x: labels.count(x) for x in labels}.items(), key=lambda t: (-t[1], t[0]))
    fifth = exact[min(4, len(exact) - 1)][1]
    must = {x for x, c in exact if c > fifth + eps * n}
    assert must <= {r.item for r in got}


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_url_path_segment_matches_python(spark, texts):
    import urllib.parse

    from quarry.functions.text import url_path_segment

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(url_path_segment(F.col("s"))).collect()]
    assert got == [urllib.parse.quote(t, safe="-._~") for t in texts]


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=500))
def test_double_text_has_the_fewest_digits(spark, numbers):
    from quarry.functions.text import double_text

    numbers += [n * 5e-324 for n in range(1, 400)]
    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    for x, text in df.select("x", double_text(F.col("x"))).collect():
        assert float(text) == x
        assert ("E" in text) == (x != 0 and not 1e-3 <= abs(x) < 1e7)
        if x != 0:
            assert _digits(text.split("E")[0]) == _digits(repr(abs(x)).split("e")[0])


def _digits(mantissa: str) -> str:
    return mantissa.replace("-", "").replace(".", "").strip("0")
