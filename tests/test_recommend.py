"""Nearest-neighbour search and the recommendation jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import knn
from quarry.operators.knn import nearest_neighbours
from quarry.operators.sketches import heavy_hitters
from quarry.plans import recommend, tracks


def brute_force(ids, points, groups, k):
    out = {}
    for i, sid in enumerate(ids):
        mask = groups == groups[i]
        d = np.sqrt(((points[mask] - points[i]) ** 2).sum(1))
        out[sid] = [x for _, x in sorted(zip(d, ids[mask]))[:k]]
    return out


@pytest.mark.parametrize("approximate", [False, True])
@pytest.mark.parametrize("per_leaf", [8, 256])
def test_neighbour_search_matches_brute_force(spark, monkeypatch, approximate, per_leaf):
    monkeypatch.setattr(knn, "POINTS_PER_LEAF", per_leaf)
    rng = np.random.default_rng(5)
    n = 600
    # Two dense blobs, a sparse halo, exact duplicates and a lone point.
    pts = np.concatenate([
        rng.normal(0, 0.1, (250, 4)), rng.normal(3, 1.0, (250, 4)),
        rng.uniform(-20, 20, (90, 4)), np.zeros((9, 4)), [[100.0, 100.0, 100.0, 100.0]],
    ])
    groups = rng.integers(0, 3, n)
    ids = np.array([f"t{i:04d}" for i in range(n)])
    rows = [(str(ids[i]), [float(x) for x in pts[i]], int(groups[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, scores array<double>, g int")
    seeds = df.select(F.col("id").alias("seed_id"), "scores", "g")
    got = nearest_neighbours(seeds, df, 10, 4, group="g", approximate=approximate).toPandas()
    lists = {s: grp.sort_values("rank").id.tolist() for s, grp in got.groupby("seed_id")}
    want = brute_force(ids, pts, groups, 10)
    if approximate:
        recall = np.mean([len(set(lists[s]) & set(want[s])) / len(want[s]) for s in want])
        assert recall >= 0.9
        assert all(lists[s][0] == s or s in lists[s] for s in want)
    else:
        assert lists == want


def test_repeated_vectors_and_crowded_leaves(spark, monkeypatch):
    monkeypatch.setattr(knn, "SEEDS_PER_PIECE", 16)  # several pieces per leaf
    monkeypatch.setattr(knn, "POINTS_PER_LEAF", 20)
    rng = np.random.default_rng(9)
    pts = np.concatenate([np.tile([0.5, 0.5], (200, 1)), rng.normal(0.5, 0.01, (150, 2)), rng.uniform(0, 9, (50, 2))])
    ids = np.array([f"t{i:04d}" for i in rng.permutation(len(pts))])
    df = spark.createDataFrame(
        [(str(i), [float(x) for x in p]) for i, p in zip(ids, pts)], "id string, scores array<double>")
    got = nearest_neighbours(df.withColumnRenamed("id", "seed_id"), df, 5, 2).toPandas()
    lists = {s: grp.sort_values("rank").id.tolist() for s, grp in got.groupby("seed_id")}
    assert lists == brute_force(ids, pts, np.zeros(len(pts)), 5)


def test_leaves_follow_density(spark):
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(0, 0.01, (3000, 3)), rng.uniform(-50, 50, (1000, 3))])
    tree = knn.SplitTree(pts, 5)
    df = spark.createDataFrame([([float(x) for x in p],) for p in pts], "v array<double>")
    sizes = [r["count"] for r in df.groupBy(tree.leaf(F.col("v"))).count().collect()]
    assert len(sizes) == 32 and max(sizes) == 125
    # A point's own leaf is always within reach of it, and all leaves are within a long reach.
    near = df.select(
        F.array_contains(tree.leaves_within(F.col("v"), F.lit(0.0)), tree.leaf(F.col("v"))).alias("own"),
        F.size(tree.leaves_within(F.col("v"), F.lit(1000.0))).alias("all"),
    )
    assert near.distinct().collect() == [(True, 32)]


def test_popular_label_join_has_plain_exchanges(spark, sf_dir):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        resolved = recommend.resolve_seed_labels(spark, sf_dir)
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "SortMergeJoin" in plan and "Aggregate" not in plan
    assert "isnotnull(artists_song" in plan


def test_fixture_index(spark):
    # A clustered index made up for the test.
    rows = [
        ("t1", "A - Seed", 0, [0.0, 0.0]), ("t2", "B - Tie", 0, [3.0, 4.0]),
        ("t3", "C - Tie", 0, [4.0, 3.0]), ("t4", "D - Near", 0, [1.0, 0.0]),
        ("t5", "E - Outside", 1, [-0.5, 0.0]), ("t6", "A - Seed", 1, [-9.0, 0.0]),
        ("t7", "F - Alone", 2, [50.0, 50.0]),
    ]
    index = spark.createDataFrame(rows, "id string, artists_song string, cluster int, scores array<double>")
    reqs = spark.createDataFrame(
        [(1, "A - Seed"), (2, "F - Alone"), (3, "Nobody - Nothing"), (4, None)],
        "request_id bigint, artists_song string")
    resolved = recommend.resolve(reqs, recommend.label_index(index))
    recs = recommend.recommend(resolved, index, k=10, width=2)
    seed = [(r.id, r.dist) for r in recs.where("request_id = 1").orderBy("rank").collect()]
    assert seed == [("t1", 0.0), ("t4", 1.0), ("t2", 5.0), ("t3", 5.0)]
    assert [r.id for r in recs.where("request_id = 2").collect()] == ["t7"]
    assert recs.where("request_id in (3, 4)").count() == 0
    top3 = recommend.recommend(resolved, index, k=3, width=2)
    assert [r.id for r in top3.where("request_id = 1").orderBy("rank").collect()] == ["t1", "t4", "t2"]


def test_recommendation_laws(spark, sf_dir):
    recs = recommend.song_recommendations(spark, sf_dir).toPandas()
    for _, grp in recs.groupby("request_id"):
        grp = grp.sort_values("rank")
        assert grp.iloc[0].id == grp.iloc[0].seed_id and grp.iloc[0].dist == 0
        assert (np.diff(grp.dist) >= 0).all() and grp.cluster.nunique() == 1
        assert list(grp["rank"]) == list(range(1, len(grp) + 1)) and len(grp) <= 10


def test_cards_and_counts(spark, sf_dir):
    cards = recommend.recommendation_cards(spark, sf_dir).toPandas()
    assert ((cards.grid_row == (cards["rank"] - 1) // 5) & (cards.grid_col == (cards["rank"] - 1) % 5)).all()
    counts = recommend.recommendation_counts(spark, sf_dir).toPandas()
    assert (counts.n_resolved <= counts.n_recommended).all()
    assert (counts.n_recommended <= 10).all()
    docs = recommend.track_metadata_extract(spark, sf_dir).toPandas().set_index("id")
    ok = set(docs.index[docs.status == "ok"])
    resolved = cards.assign(ok=cards.id.isin(ok)).groupby("request_id").ok.sum()
    assert (counts.set_index("request_id").n_resolved == resolved.loc[counts.request_id].to_numpy()).all()
    assert resolved.sum() > 0
    known = cards[cards.id.isin(docs.index)]
    for column in ("name", "cover_url"):
        want = docs.loc[known.id, column].to_numpy()
        assert (known[column].fillna("").to_numpy() == pd.Series(want).fillna("").to_numpy()).all()
        assert cards[~cards.id.isin(docs.index)][column].isna().all()


def test_global_exact_against_brute_force(spark, sf_dir):
    got = recommend.recommend_global_exact(spark, sf_dir).toPandas()
    scores = tracks.track_pca_scores(spark, sf_dir).toPandas()
    ids = scores.id.to_numpy()
    pts = np.stack(scores.scores.to_numpy())
    pos = {s: i for i, s in enumerate(ids)}
    for _, grp in list(got.groupby("request_id"))[:60]:
        seed = grp.seed_id.iloc[0]
        d = np.sqrt(((pts - pts[pos[seed]]) ** 2).sum(1))
        want = [x for _, x in sorted(zip(d, ids))[:10]]
        assert grp.sort_values("rank").id.tolist() == want


def test_fixed_centres_approximation_and_recall(spark, sf_dir):
    scores = recommend.saved_scores(spark, sf_dir).toPandas()
    ids, pts = scores.id.to_numpy(), np.stack(scores.scores.to_numpy())
    fixed = tracks.assign_to_fixed_centres(spark, sf_dir).toPandas().set_index("id").loc[ids].cluster.to_numpy()
    learned = tracks.learned_index(spark, sf_dir).toPandas().set_index("id").loc[ids].cluster.to_numpy()
    pos = {s: i for i, s in enumerate(ids)}

    def nearest(seed, among):
        d = np.sqrt(((pts[among] - pts[pos[seed]]) ** 2).sum(1))
        return [x for _, x in sorted(zip(d, ids[among]))[:10]]

    got = recommend.recommend_fixed_centres(spark, sf_dir).toPandas()
    for seed, grp in list(got.drop_duplicates(["seed_id", "rank"]).groupby("seed_id"))[:60]:
        assert grp.sort_values("rank").id.tolist() == nearest(seed, fixed == fixed[pos[seed]])

    everywhere = np.full(len(ids), True)
    recall = recommend.cluster_recall_vs_global(spark, sf_dir).toPandas().drop_duplicates("seed_id").head(60)
    exact = {s: nearest(s, everywhere) for s in recall.seed_id}
    for row in recall.itertuples():
        same = sum(learned[pos[x]] == learned[pos[row.seed_id]] for x in exact[row.seed_id])
        assert (row.global_top, row.in_cluster) == (10, same)

    approx = recommend.approx_nearest_tracks(spark, sf_dir).toPandas()
    lists = {r: set(grp.id) for r, grp in approx.groupby("request_id")}
    found = [len(lists[r.request_id] & set(exact[r.seed_id])) / 10 for r in recall.itertuples()]
    assert np.mean(found) >= 0.9


def test_all_tracks_laws(spark, sf_dir):
    out = recommend.recommend_all_tracks(spark, sf_dir).toPandas()
    sizes = out.groupby("cluster").seed_id.nunique()
    for seed, grp in out.groupby("seed_id"):
        assert len(grp) == min(10, sizes[grp.cluster.iloc[0]])
        assert grp.sort_values("rank").iloc[0].id == seed


def test_heavy_hitters_within_error(spark, sf_dir):
    labels = recommend.requests(spark, sf_dir).where("artists_song is not null")
    n = labels.count()
    got = heavy_hitters(labels.repartition(7), "artists_song", 20).toPandas()
    exact = labels.groupBy("artists_song").count().toPandas().set_index("artists_song")["count"]
    for r in got.itertuples():
        assert abs(r.est_count - exact[r.item]) <= 0.001 * n
    twentieth = exact.sort_values(ascending=False).iloc[19]
    must = set(exact[exact > twentieth + 0.001 * n].index)
    assert must <= set(got.item)


def test_neighbour_search_keeps_pairs_inside_tasks(spark):
    rng = np.random.default_rng(3)
    rows = [(f"t{i}", rng.normal(size=3).tolist()) for i in range(1500)]
    df = spark.createDataFrame(rows, "id string, scores array<double>")

    def most_rows(node):
        rows, parts = node.metrics().get("numOutputRows"), node.children()
        below = [most_rows(parts.apply(i)) for i in range(parts.size())]
        return max([rows.get().value() if rows.isDefined() else 0, *below])

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = nearest_neighbours(df.withColumnRenamed("id", "seed_id"), df, 5, 3)
        assert len(found.collect()) == 5 * len(rows)
        assert most_rows(found._jdf.queryExecution().executedPlan()) < 50 * len(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
