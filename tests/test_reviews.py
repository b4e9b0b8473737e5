"""Payment checks, risk figures, price alerts, table history and playlists, against brute force."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.medians import exact_medians
from quarry.operators.price_moves import price_moves
from quarry.plans import copy_history, market_risk, payment_checks, quotes
from quarry.plans import playlists as playlist_jobs
from quarry.plans.expected_sql import expected_sql
from quarry.plans.playlists import playlists
from quarry.streaming.alerts import watch_prices

from .compare import assert_same_rows


def test_payments_to_review(spark, duck, sf_dir):
    got = payment_checks.payments_to_review(spark, sf_dir)
    assert_same_rows(got, duck.execute(expected_sql("payments_to_review")).df())


def test_exact_medians_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaaab"), int(10 ** rng.uniform(0, 7))) for _ in range(3000)] + [("one", 7), ("two", 1), ("two", 2)]
    got = exact_medians(spark.createDataFrame(rows, "key string, value long"), ["key"], "value").collect()
    want = {k: statistics.median(v for key, v in rows if key == k) for k in {key for key, _ in rows}}
    assert {r.key: r.median for r in got} == want


def test_risk_figures_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for symbol in "ABCD":
        price = 100.0
        for day in sorted(rng.choice(30, size=2 if symbol == "D" else 12, replace=False)):
            for hour in (9, 17):
                price *= float(np.exp(rng.normal(0, 0.1)))
                rows.append((symbol, dt.datetime(2024, 1, 1 + int(day), hour), len(rows), price, 50 * price))
    table = spark.createDataFrame(
        rows + [("Z", dt.datetime(2024, 1, 5), 999, 0.0, 5.0)],  # no price: no figures
        "symbol string, fetched_at timestamp_ntz, fetch_id long, price double, market_cap double",
    )
    level = {r.day: r.index_level for r in quotes.market_index(table).collect()}
    got = {r.symbol: r for r in market_risk.risk_figures(table).collect()}
    assert set(got) == set("ABCD")
    for symbol, figures in got.items():
        close = {at.date(): price for s, at, _, price, _ in rows if s == symbol}
        p, m = np.array(list(close.values())), np.array([level[d] for d in close])
        moves, market = p[1:] / p[:-1] - 1, m[1:] / m[:-1] - 1
        falls = [1 - p[j] / p[i] for i in range(len(p)) for j in range(i, len(p))]
        assert figures.days == len(p)
        assert figures.total_return == pytest.approx(p[-1] / p[0] - 1)
        assert figures.max_drawdown == pytest.approx(max(falls))
        if len(moves) < 2:
            assert figures.volatility is None and figures.beta is None
        else:
            assert figures.volatility == pytest.approx(moves.std(ddof=1))
            assert figures.beta == pytest.approx(np.polyfit(market, moves, 1)[0])


def land_quotes(spark, folder, number, rows):
    """Write made-up responses ``(fetch_id, symbol, minute, price)`` as one landed file."""
    body = '{{"quote": {{"regularMarketPrice": {}, "dividendsInfo": {{"dividendsPerShare": {{"raw": 0}}}}, ' \
           '"marketCap": {{"raw": 1}}, "regularMarketVolume": {{"raw": 1}}}}}}'
    start = dt.datetime(2024, 3, 1)
    table = [(i, s, body.format(p), None, start + dt.timedelta(minutes=m)) for i, s, m, p in rows]
    spark.createDataFrame(
        table, "fetch_id long, symbol string, body string, error string, fetched_at timestamp_ntz"
    ).coalesce(1).write.parquet(f"{folder}/quote_responses-{number}.parquet")


def test_price_alerts_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(11)
    rows, price = [], {"AB": 10.0, "CD": 50.0, "EF": 3.0}
    for i in range(900):
        symbol = rng.choice(["AB", "AB", "AB", "CD", "EF"])
        price[symbol] = max(0.5, round(price[symbol] * rng.uniform(0.94, 1.06), 2))
        rows.append((i, symbol, i, 0.0 if i % 50 == 7 else price[symbol]))
    want, reference = {}, {}
    for i, symbol, _, p in rows:
        if p <= 0:
            continue
        before = reference.setdefault(symbol, p)
        if abs(p / before - 1) > 0.1:
            want[i] = (symbol, before, p, p / before - 1)
            reference[symbol] = p
    assert len(want) > 50

    def found(alerts):
        listed = [(r.fetch_id, (r.symbol, r.reference_price, r.price, r.change)) for r in alerts.collect()]
        assert len(listed) == len(dict(listed))
        return dict(listed)

    land_quotes(spark, tmp_path / "whole", 0, rows + rows[100:200])
    assert found(watch_prices(spark, str(tmp_path / "whole"), str(tmp_path / "whole-state"))) == want
    parts = str(tmp_path / "parts")
    for number, (a, b) in enumerate([(0, 333), (300, 640), (640, 900)]):  # some land again in the next file
        land_quotes(spark, parts, number, rows[a:b])
        got = found(watch_prices(spark, parts, str(tmp_path / "parts-state")))
        assert got == {i: alert for i, alert in want.items() if i < b}


def test_price_moves_do_not_depend_on_pieces(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 3, 1)
    rows = [("AB", start + dt.timedelta(minutes=7 * i), i, 10 * rng.uniform(0.8, 1.2)) for i in range(600)]
    fetches = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, fetch_id long, price double")
    known = spark.createDataFrame([("AB", 10.0), ("CD", 1.0)], "symbol string, reference double")
    results = []
    for size in (1, 50, 10_000):
        alerts, after = price_moves(fetches, known, 0.1, size)
        results.append((sorted(alerts.collect()), after.collect()))
    assert results[0] == results[1] == results[2] and len(results[0][0]) > 100


def test_history_gives_back_every_copy(spark, tmp_path):
    dest, schema = str(tmp_path / "history"), "id long, plan string, fee double"
    copies = {
        dt.date(2025, 1, 1): [(1, "a", 1.0), (2, None, 2.0), (3, "c", None)],
        dt.date(2025, 1, 5): [(1, "a", 1.0), (2, "b", 2.0), (4, "d", 4.0)],
        dt.date(2025, 2, 1): [],
        dt.date(2025, 3, 1): [(1, "a", 1.0), (2, "B", 2.0), (3, "c", None)],
    }
    for _ in range(2):  # loading again changes nothing
        for day, rows in copies.items():
            copy_history.load_copy(spark.createDataFrame(rows, schema), dest, day, "id")
    history = copy_history.read_history(spark, dest, spark.createDataFrame([], schema).schema)
    versions = history.collect()
    assert len(versions) == 8
    for day, rows in copies.items():
        then = [tuple(r)[:3] for r in versions if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)]
        assert sorted(then, key=str) == sorted(rows, key=str)

    broken = spark.createDataFrame([(9, "x", 1.0)], schema).withColumn("plan", F.raise_error(F.lit("lost source")))
    with pytest.raises(Exception, match="lost source"):
        copy_history.load_copy(broken.withColumn("plan", F.col("plan").cast("string")), dest, dt.date(2025, 4, 1), "id")
    after = copy_history.read_history(spark, dest, spark.createDataFrame([], schema).schema)
    assert sorted(after.collect(), key=str) == sorted(versions, key=str)
    with pytest.raises(ValueError):
        copy_history.load_copy(spark.createDataFrame([], schema), dest, dt.date(2025, 2, 2), "id")


def test_playlists_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(8)
    points = rng.integers(0, 5, size=(150, 2)).astype(float)  # many tracks are equally near
    songs = [(f"t{i:03d}", f"t{i - i % 3:03d}" if i < 60 else f"t{i:03d}", p.tolist()) for i, p in enumerate(points)]
    seeds = [songs[i][0] for i in range(0, 150, 10)]
    got = playlists(
        spark.createDataFrame([(s,) for s in seeds], "seed_id string"),
        spark.createDataFrame(songs, "id string, song string, scores array<double>"),
        str(tmp_path / "lists"), neighbours=12, width=2,  # few enough that some lists must look further
    ).collect()
    want = set()
    for seed in seeds:
        at = next(s for s in songs if s[0] == seed)
        played = {at[1]}
        want.add((seed, 1, seed, 0.0))
        for rank in range(2, 11):
            near = [(float(np.hypot(*np.subtract(s[2], at[2]))), s[0], s) for s in songs if s[1] not in played]
            least = min(near)[0]
            _, step, at = min((name, d, s) for d, name, s in near if d <= least + 1e-9)
            played.add(at[1])
            want.add((seed, rank, at[0], round(step, 9)))
    assert {(r.seed_id, r.rank, r.id, round(r.step, 9)) for r in got} == want and len(got) == len(want)


def test_playlists_list_each_place_once(spark, tmp_path, monkeypatch):
    # 300 releases with the same features, each a song of its own, and a few tracks beside them.
    songs = [(f"t{i:03d}", f"t{i:03d}", [0.0, 0.0]) for i in range(300)]
    songs += [(f"u{i}", f"u{i}", [float(i), 1.0]) for i in range(1, 6)]
    asked = []
    search = playlist_jobs.nearest_neighbours
    monkeypatch.setattr(
        playlist_jobs, "nearest_neighbours", lambda seeds, *rest, **named: asked.append(seeds.count()) or search(seeds, *rest, **named)
    )
    got = playlists(
        spark.createDataFrame([("t150",), ("u1",)], "seed_id string"),
        spark.createDataFrame(songs, "id string, song string, scores array<double>"), str(tmp_path / "lists"), width=2,
    ).collect()
    lists = {s: [r.id for r in sorted(got, key=lambda r: r.rank) if r.seed_id == s] for s in ("t150", "u1")}
    assert lists["t150"] == ["t150", *[f"t{i:03d}" for i in range(9)]]
    assert lists["u1"] == ["u1", "u2", "u3", "u4", "u5", *[f"t{i:03d}" for i in range(5)]]
    assert asked == [6]  # six places, searched once
