"""Track validation, scaling, principal components and clustering."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.kmeans import Centres, centre_sums, fit_all_counts, fit_kmeans, total_costs
from quarry.operators.pca import fit_feature_model, variance_table
from quarry.plans import tracks

SQL_CHECKED = [
    "track_validation", "scaler_parameters", "scaled_track_features", "track_preview",
]


@pytest.fixture(scope="module")
def exact(spark, sf_dir):
    """Eigen-decomposition of the scaled features computed with numpy."""
    valid = tracks.valid_tracks(spark, sf_dir).toPandas()
    x = valid[list(tracks.FEATURES)].astype(float).to_numpy()
    s = x.std(axis=0, ddof=1)
    y = x / np.where(s == 0, np.inf, s)
    values, vectors = np.linalg.eigh(np.cov(y, rowvar=False))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(vectors.shape[1]):
        i = int(np.argmax(np.abs(vectors[:, j])))
        if vectors[i, j] < 0:
            vectors[:, j] *= -1
    return valid, y, values, vectors


def test_variance_ratios(spark, sf_dir, exact):
    _, _, values, _ = exact
    got = tracks.explained_variance_table(spark, sf_dir).orderBy("component").toPandas()
    ratios = values / values.sum()
    assert np.allclose(got.ratio, ratios, atol=1e-9)
    assert np.allclose(got.cumulative, np.cumsum(ratios), atol=1e-9)
    assert np.allclose(got.total_percent, 100.0)
    chosen = tracks.choose_pca_components(spark, sf_dir).first()
    assert chosen.chosen == int(np.sum(np.cumsum(ratios) <= 0.7 + 1e-12))
    assert chosen.used == max(chosen.chosen, 1)


def test_loadings_and_scores(spark, sf_dir, exact):
    valid, y, _, vectors = exact
    loadings = tracks.pca_loadings(spark, sf_dir).toPandas()
    for j in range(6):
        got = loadings[loadings.component == j + 1].set_index("feature").loading
        assert np.allclose([got[f] for f in tracks.FEATURES], vectors[:, j], atol=1e-9)
    scores = tracks.track_pca_scores(spark, sf_dir).toPandas().set_index("id")
    want = y @ vectors[:, :6]
    got = np.stack(scores.loc[valid.id].scores.to_numpy())
    assert np.allclose(got, want, atol=1e-8)
    assert np.allclose(scores.loc[valid.id].x, want[:, 0], atol=1e-8)


def test_iterative_components(spark, sf_dir, exact):
    _, _, values, vectors = exact
    got = tracks.leading_components_iterative(spark, sf_dir).toPandas()
    for j in range(6):
        part = got[got.component == j + 1].set_index("feature")
        assert np.allclose([part.loading[f] for f in tracks.FEATURES], vectors[:, j], atol=1e-6)
        assert part.ratio.iloc[0] == pytest.approx(values[j] / values.sum(), abs=1e-9)


def test_chosen_k_projection_is_a_prefix(spark, sf_dir):
    chosen = tracks.pca_projection_chosen_k(spark, sf_dir).toPandas().set_index("id")
    full = tracks.track_pca_scores(spark, sf_dir).toPandas().set_index("id")
    k = len(chosen.scores.iloc[0])
    assert k >= 1
    for i in chosen.index[:50]:
        assert np.allclose(chosen.scores[i], full.scores[i][:k])


def test_hand_checked_features(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0, 7.0), ("b", 2.0, 1.0, 7.0), ("c", 3.0, 4.0, 7.0),
         ("d", 4.0, 3.0, 7.0), ("e", 5.0, 5.0, 7.0)],
        "id string, f0 double, f1 double, f2 double",
    )
    model = fit_feature_model(df, ["f0", "f1", "f2"])
    assert model.scale_factors[2] == 0.0
    assert model.stddevs[0] == pytest.approx(1.581139, abs=1e-6)
    assert np.allclose(model.ratios(), [0.9, 0.1, 0.0], atol=1e-9)
    assert model.chosen_components(0.7) == 0 and model.chosen_components(0.95) == 1
    first = {r.id: r.s[0] for r in df.select("id", model.scores(1).alias("s")).collect()}
    assert first["a"] == pytest.approx(1.341641, abs=1e-6)
    assert first["c"] == pytest.approx(3.130495, abs=1e-6)
    assert first["e"] == pytest.approx(4.472136, abs=1e-6)
    table = variance_table(spark, model).orderBy("component").collect()
    assert [round(r.cumulative, 9) for r in table] == [0.9, 1.0, 1.0]


def _lloyd_cost(points, k, seed, restarts=4, iters=100):
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(restarts):
        centres = [points[rng.integers(len(points))]]
        for _ in range(1, k):
            d2 = np.min([((points - c) ** 2).sum(1) for c in centres], axis=0)
            centres.append(points[rng.choice(len(points), p=d2 / d2.sum())])
        centres = np.array(centres)
        for _ in range(iters):
            labels = np.argmin(((points[:, None, :] - centres[None]) ** 2).sum(2), axis=1)
            new = np.array([points[labels == c].mean(0) if np.any(labels == c) else centres[c]
                            for c in range(k)])
            if np.allclose(new, centres):
                break
            centres = new
        labels = np.argmin(((points[:, None, :] - centres[None]) ** 2).sum(2), axis=1)
        best = min(best, sum(((points[labels == c] - points[labels == c].mean(0)) ** 2).sum()
                             for c in range(k) if np.any(labels == c)))
    return best


def test_cluster_index_laws(spark, sf_dir):
    index = tracks.track_cluster_index(spark, sf_dir).toPandas()
    centres = tracks.learned_centres(spark, sf_dir)
    points = np.stack(index.scores.to_numpy())
    c = np.array(centres.centres)
    d2 = ((points[:, None, :] - c[None]) ** 2).sum(2)
    assert (index.cluster.to_numpy() == np.argmin(d2, axis=1)).all()
    assert index.cluster.nunique() <= 50 and index.id.is_unique
    cost = sum(((points[index.cluster == k] - points[index.cluster == k].mean(0)) ** 2).sum()
               for k in index.cluster.unique())
    assert cost <= 1.25 * _lloyd_cost(points, 50, 7)


def test_centres_and_sizes(spark, sf_dir):
    n_valid = tracks.valid_tracks(spark, sf_dir).count()
    centres = tracks.kmeans_centres(spark, sf_dir).toPandas()
    assert centres.members.sum() == n_valid and len(centres) <= 50
    sizes = tracks.cluster_sizes(spark, sf_dir).toPandas()
    assert sizes.members.sum() == n_valid
    assert ((sizes.short_lists == np.where(sizes.members < 10, sizes.members, 0))).all()
    profile = tracks.cluster_feature_profile(spark, sf_dir).toPandas()
    for f, part in profile.groupby("feature"):
        weighted = (part["mean"] * part.members).sum() / part.members.sum()
        assert weighted == pytest.approx(part.overall_mean.iloc[0], rel=1e-9)


def test_fixed_centres(spark, sf_dir):
    got = tracks.assign_to_fixed_centres(spark, sf_dir).toPandas().set_index("id")
    scores = tracks.track_pca_scores(spark, sf_dir).toPandas().sort_values("id")
    pts = np.stack(scores.scores.to_numpy())
    centres = pts[:50]
    d2 = ((pts[:, None, :] - centres[None]) ** 2).sum(2)
    want = np.argmin(d2, axis=1)
    assert (got.loc[scores.id].cluster.to_numpy() == want).all()
    assert np.allclose(got.loc[scores.id].dist, np.sqrt(d2.min(1)))


def test_nearest_centre_ties_to_lower_index(spark):
    df = spark.createDataFrame([([0.0, 0.0],)], "v array<double>")
    centres = Centres([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]])
    assert centres.assign(df, "v").first().cluster == 0


def test_mllib_stages_agree(spark, sf_dir):
    from quarry.operators.features import (
        assemble_features, feature_pipeline, pca_explained_variance, scale_features,
        vector_components,
    )

    valid = tracks.valid_tracks(spark, sf_dir)
    model = tracks.fit_model(valid)
    scaled, _ = scale_features(assemble_features(valid, list(tracks.FEATURES)))
    row = scaled.select("id", "features_scaled").orderBy("id").first()
    mine = valid.where(F.col("id") == row.id).select(model.scaled_array()).first()[0]
    assert np.allclose(row.features_scaled.toArray(), mine, atol=1e-9)
    fitted = feature_pipeline(list(tracks.FEATURES), k=6).fit(valid)
    assert np.allclose(pca_explained_variance(fitted), model.ratios()[:6], atol=1e-9)
    projected = vector_components(fitted.transform(valid), "pca_features", ["x", "y"])
    ours = {r.id: r.s for r in valid.select("id", model.scores(2).alias("s")).collect()}
    for r in projected.select("id", "x", "y").limit(20).collect():
        assert abs(abs(r.x) - abs(ours[r.id][0])) < 1e-7 and abs(abs(r.y) - abs(ours[r.id][1])) < 1e-7


def test_refresh_switches_the_served_index_only_when_complete(spark, sf_dir, monkeypatch):
    root = tracks.index_root(spark, sf_dir)
    tracks.recommendation_index_refresh(spark, sf_dir)
    first = tracks.served_build(spark, root)
    refreshed = tracks.recommendation_index_refresh(spark, sf_dir)
    second = tracks.served_build(spark, root)
    assert second != first
    assert refreshed.count() == tracks.valid_tracks(spark, sf_dir).count()
    assert all(second in f for f in tracks.learned_index(spark, sf_dir).inputFiles())

    def fail(*_):
        raise OSError("no space left")  # made up for the test

    monkeypatch.setattr(tracks, "index_rows", fail)  # after the new centres are written
    with pytest.raises(OSError):
        tracks.recommendation_index_refresh(spark, sf_dir)
    assert tracks.served_build(spark, root) == second


def test_signature_sees_files_at_any_depth(spark, tmp_path):
    deep = tmp_path / "tracks.parquet" / "year=2020" / "key=1"
    deep.mkdir(parents=True)
    (deep / "part-0.parquet").write_bytes(b"a")
    before = tracks.catalogue_signature(spark, str(tmp_path))
    (deep / "part-1.parquet").write_bytes(b"b")
    assert tracks.catalogue_signature(spark, str(tmp_path)) != before


def test_cost_sweep_and_scatter_points(spark, sf_dir):
    sweep = tracks.kmeans_k_sweep(spark, sf_dir, ks=(2, 12)).toPandas()
    assert list(sweep.k) == [2, 12] and (sweep.centres <= sweep.k).all()
    assert sweep.cost[0] > sweep.cost[1] > 0
    points = tracks.cluster_scatter_points(spark, sf_dir).toPandas().set_index("id")
    index = tracks.learned_index(spark, sf_dir).toPandas().set_index("id").loc[points.index]
    assert np.array_equal(points[["x", "y"]].to_numpy(), np.stack(index.scores)[:, :2])
    assert (points.cluster == index.cluster).all() and len(points) == len(index)


def test_all_cluster_counts_fit_together(spark):
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(5 * i, 0.3, (60, 3)) for i in range(6)])
    df = spark.createDataFrame([(p,) for p in points.tolist()], "v array<double>")
    fitted = fit_all_counts(df, "v", [1, 3, 6, 500])
    for centres in fitted.values():
        far = ((points[:, None] - np.array(centres.centres)) ** 2).sum(axis=2)
        assert centres.cost == pytest.approx(far.min(axis=1).sum(), abs=1e-6)
    assert np.allclose(fitted[1].centres[0], points.mean(axis=0))
    assert fitted[6].cost <= fit_kmeans(df, "v", k=6).cost * 1.001
    assert fitted[500].cost == pytest.approx(0, abs=1e-9)
    assert fit_all_counts(df.limit(0), "v", [2])[2].k == 0


def test_centre_sums_hold_few_distances_at_once():
    rng = np.random.default_rng(4)
    points, fitted = rng.normal(size=(100_000, 3)), {k: rng.normal(size=(k, 3)) for k in (1, 40)}
    tracemalloc.start()
    sums, costs = centre_sums(points, fitted), total_costs(points, fitted)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 5e6  # all distances to the 40 centres take 32 MB
    for k, centres in fitted.items():
        far = ((points[:, None] - centres) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        assert np.allclose(sums[k], [[*points[near == i].sum(axis=0), (near == i).sum()] for i in range(k)])
        assert costs[k] == pytest.approx(far.min(axis=1).sum())


def test_only_rows_of_repeated_ids_are_compared(spark, sf_dir, monkeypatch):
    compared, compare = [], tracks._compared
    monkeypatch.setattr(tracks, "_compared", lambda rows: compared.append(rows) or compare(rows))
    rows = tracks.catalogue(spark, sf_dir)
    # Made up: rows without an id, one of them twice.
    unnamed = rows.limit(2).withColumn("id", F.lit(None).cast("string"))
    rows = rows.unionByName(unnamed).unionByName(unnamed.limit(1)).persist()
    some = tracks.with_reason(rows)
    monkeypatch.setattr(tracks, "MANY_IDS", -1)
    every = tracks.with_reason(rows)
    assert some.columns == every.columns
    assert some.exceptAll(every).isEmpty() and every.exceptAll(some).isEmpty()
    alone = rows.dropna(subset="id").groupBy("id").count().where("count = 1").count()
    assert [c.count() for c in compared] == [rows.count() - alone, rows.count()]
    rows.unpersist()
