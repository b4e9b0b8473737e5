"""The recommender's feature model: validate, scale, project, cluster.

Tracks are validated once (exact repeats collapse, rows with null or NaN
features and ids carrying two different rows are quarantined).  The scaler
and principal components are fitted in two aggregate passes, the 50 k-means
centres with MLlib, and both models are saved; the clustered index is then
a pure projection of the valid tracks through the saved models.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import distance
from quarry.operators.kmeans import Centres, fit_all_counts, fit_kmeans
from quarry.operators.pca import (
    FeatureModel, fit_feature_model, fit_scaler, subspace_iteration, variance_table,
)
from quarry.session import workspace
from quarry.sources.sinks import (
    committed_versions, current_version, file_system, new_version_name, publish, publish_and_read, read_current,
)
from quarry.sources.tables import read_table

# The 15 audio features, in table order.
FEATURES = (
    "acousticness", "danceability", "energy", "instrumentalness", "liveness",
    "loudness", "speechiness", "tempo", "valence", "duration_ms",
    "key", "mode", "explicit", "popularity", "year",
)
COMPONENTS = 6
CLUSTERS = 50
SEED = 1224
VARIANCE_THRESHOLD = 0.7
MANY_IDS = 500_000  # repeated ids that are still sent to every task: some tens of megabytes


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed track catalogue."""
    return read_table(spark, data_dir, "tracks")


def with_reason(tracks: DataFrame) -> DataFrame:
    """Distinct track rows, each with its rejection reason (null = valid).

    A row can only repeat or conflict with rows of the same id.  So the ids
    that come more than once are listed first, and only their rows are
    shuffled and compared, unless there are very many of them.
    """
    spark = tracks.sparkSession
    repeated = publish_and_read(
        tracks.groupBy("id").agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("id").isNotNull() & (F.col("__rows") > 1)),
        workspace(spark, "tracks", "repeated_ids"),
    )
    if repeated.count() > MANY_IDS:
        return _compared(tracks)
    marked = tracks.join(F.broadcast(repeated), "id", "left")
    alone = F.col("__rows").isNull() & F.col("id").isNotNull()
    once = marked.where(alone).drop("__rows").withColumn("reason", _feature_reason())
    return once.unionByName(_compared(marked.where(~alone).drop("__rows")))


def _feature_reason() -> Column:
    """Why a row's features can't be used (null = they can)."""
    has_null = F.lit(False)
    has_nan = F.lit(False)
    for f in FEATURES:
        c = F.col(f)
        has_null = has_null | c.isNull()
        has_nan = has_nan | F.isnan(c.cast("double"))
    return F.when(has_null, "null_feature").when(has_nan, "nan_feature")


def _compared(tracks: DataFrame) -> DataFrame:
    """``with_reason`` for rows whose ids may repeat.

    The id conflict check counts, per id, the distinct rows that pass the
    feature checks: an aggregate joined back on id, so even a very common
    id is counted map-side first.
    """
    rows = tracks.distinct().withColumn("__feature_reason", _feature_reason())
    fit_rows = (
        rows.where(F.col("__feature_reason").isNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("__fit_rows"))
    )
    joined = rows.join(fit_rows, "id", "left")
    reason = F.coalesce(
        F.col("__feature_reason"),
        F.when(F.col("__fit_rows") > 1, F.lit("conflicting_id")),
    )
    return joined.withColumn("reason", reason).drop("__feature_reason", "__fit_rows")


def valid_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, fully featured tracks with unique ids."""
    checked = with_reason(catalogue(spark, data_dir))
    return checked.where(F.col("reason").isNull()).select("id", "artists_song", *FEATURES)


def fit_model(valid: DataFrame) -> FeatureModel:
    """Fit scaling and full-rank components on valid tracks."""
    return fit_feature_model(valid, list(FEATURES))


def project(valid: DataFrame, model: FeatureModel, k: int = COMPONENTS) -> DataFrame:
    """Valid tracks with their first ``k`` component scores."""
    return valid.select("id", "artists_song", model.scores(k).alias("scores"))


def scored_tracks(spark: SparkSession, data_dir: str, k: int = COMPONENTS):
    """Valid tracks with their ``k`` scores, and the fitted model."""
    valid = valid_tracks(spark, data_dir)
    model = fit_model(valid)
    return project(valid, model, k), model


# --- validation and scaling ------------------------------------------------------------


def validated(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Validate the catalogue once: write every row's verdict and the
    quarantine under ``root``, and return the valid tracks as written."""
    checked = publish_and_read(with_reason(catalogue(spark, data_dir)), f"{root}/checked")
    publish(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    return checked.where(F.col("reason").isNull()).select("id", "artists_song", *FEATURES)


def track_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid tracks and the quarantine; return every distinct row
    with its verdict."""
    checked = publish_and_read(
        with_reason(catalogue(spark, data_dir)), workspace(spark, "tracks", "checked")
    )
    publish(
        checked.where(F.col("reason").isNull()).select("id", "artists_song", *FEATURES),
        workspace(spark, "tracks", "valid"),
    )
    publish(
        checked.where(F.col("reason").isNotNull()), workspace(spark, "tracks", "quarantine")
    )
    return checked.select(
        "id", "artists_song", F.col("reason").isNull().alias("valid"), "reason"
    )


def feature_model(spark: SparkSession, data_dir: str) -> FeatureModel:
    """The feature model of the served index; before there is one, a model
    fitted and saved on its own (the catalogue's files identify it)."""
    root = index_root(spark, data_dir)
    dest = f"{served_build(spark, root) or root}/feature_model"
    path = current_version(spark, dest)
    if path is not None:
        return FeatureModel.from_table(spark.read.parquet(path))
    model = fit_model(valid_tracks(spark, data_dir))
    save_model(spark, model, dest)
    return model


def scaler_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: count, mean, sample standard deviation and scale factor."""
    model = feature_model(spark, data_dir)
    return model.table(spark).drop("loadings", "eigenvalue")


def scaled_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and scaled feature vectors of every valid track."""
    valid = valid_tracks(spark, data_dir)
    model = feature_model(spark, data_dir)
    return valid.select(
        "id", "artists_song", model.raw_array().alias("features"),
        model.scaled_array().alias("scaled"),
    )


def track_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` valid tracks by id, raw and scaled: a top-n, not a sort."""
    valid = valid_tracks(spark, data_dir)
    model = feature_model(spark, data_dir)
    first = valid.orderBy("id").limit(n)
    return first.select(
        "id", "artists_song", model.raw_array().alias("features"),
        model.scaled_array().alias("scaled"),
    )


# --- principal components --------------------------------------------------------------


def explained_variance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance ratio, running total and total percent per component."""
    return variance_table(spark, feature_model(spark, data_dir))


def choose_pca_components(
    spark: SparkSession, data_dir: str, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Components whose cumulative ratio stays at or under the threshold."""
    table = explained_variance_table(spark, data_dir)
    chosen = F.count_if(F.col("cumulative") <= F.lit(threshold + 1e-12)).cast("int")
    counted = table.agg(chosen.alias("chosen"), F.collect_list(
        F.struct("component", "cumulative")).alias("__all"))
    used = F.greatest(F.col("chosen"), F.lit(1))
    return counted.select(
        F.lit(float(threshold)).alias("threshold"),
        "chosen",
        used.alias("used"),
        F.filter("__all", lambda s: s["component"] == used)[0]["cumulative"].alias(
            "cumulative_at_used"
        ),
    )


def pca_loadings(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """Loadings of the first ``k`` signed components, one row per feature."""
    model = feature_model(spark, data_dir)
    rows = [
        (j + 1, f, float(model.components[j][i]))
        for j in range(min(k, len(model.components)))
        for i, f in enumerate(model.features)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def save_model(spark: SparkSession, model: FeatureModel, dest: str) -> str:
    """Publish the feature model as a one-row-per-feature table."""
    return publish(model.table(spark), dest)


def track_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature model end to end: quarantine, fit, save, project, store."""
    valid = validated(spark, data_dir, workspace(spark, "tracks"))
    model = fit_model(valid)
    save_model(spark, model, f"{index_root(spark, data_dir)}/feature_model")
    scores = project(valid, model)
    stored = publish_and_read(scores, workspace(spark, "tracks", "scores"))
    return stored.select(
        "id", "artists_song", "scores",
        F.get("scores", 0).alias("x"), F.get("scores", 1).alias("y"),
    )


def pca_projection_chosen_k(
    spark: SparkSession, data_dir: str, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Scores on as many components as the variance rule chooses (at least one)."""
    valid = valid_tracks(spark, data_dir)
    model = feature_model(spark, data_dir)
    k = max(model.chosen_components(threshold), 1)
    return valid.select("id", model.scores(k).alias("scores"))


def leading_components_iterative(
    spark: SparkSession, data_dir: str, k: int = COMPONENTS
) -> DataFrame:
    """Leading components by block power iteration, one aggregate per pass;
    only each feature's mean and standard deviation are fitted first."""
    valid = valid_tracks(spark, data_dir).persist()
    model = fit_scaler(valid, list(FEATURES))
    trace = float(sum(
        (s * f) ** 2 for s, f in zip(model.stddevs, model.scale_factors)
        if s is not None and f is not None
    ))
    values, vectors, passes = subspace_iteration(valid, model, k)
    valid.unpersist()
    rows = [
        (j + 1, feature, float(vectors[i, j]), float(values[j] / trace) if trace else 0.0, passes)
        for j in range(vectors.shape[1])
        for i, feature in enumerate(model.features)
    ]
    return spark.createDataFrame(
        rows, "component int, feature string, loading double, ratio double, iterations int"
    )


# --- clustering -------------------------------------------------------------------------


def index_rows(scores: DataFrame, centres: Centres) -> DataFrame:
    """Scored tracks with the cluster of their nearest centre."""
    return centres.assign(scores, "scores").select("id", "artists_song", "cluster", "scores")


def save_centres(spark: SparkSession, centres: Centres, dest: str) -> str:
    """Publish the centres as a table of (cluster, centre)."""
    df = spark.createDataFrame(
        [(i, c) for i, c in enumerate(centres.centres)], "cluster int, centre array<double>"
    )
    return publish(df, dest)


def load_centres(spark: SparkSession, dest: str) -> Centres:
    """The served centres, ordered by cluster id."""
    rows = sorted(read_current(spark, dest).collect(), key=lambda r: r.cluster)
    return Centres([list(r.centre) for r in rows])


def build_index(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Fit and write a complete index under ``root``: verdicts, quarantine,
    feature model, centres and the clustered index table.  Returns the index
    as written."""
    return build_index_of(validated(spark, data_dir, root), root)


def build_index_of(valid: DataFrame, root: str) -> DataFrame:
    """Fit and write feature model, centres and clustered index of valid tracks."""
    spark = valid.sparkSession
    model = fit_model(valid)
    scores = project(valid, model).persist()
    centres = fit_kmeans(scores, "scores", k=CLUSTERS, seed=SEED)
    save_model(spark, model, f"{root}/feature_model")
    save_centres(spark, centres, f"{root}/centres")
    index = publish_and_read(index_rows(scores, centres), f"{root}/index")
    scores.unpersist()
    return index


def catalogue_signature(spark: SparkSession, data_dir: str) -> str:
    """Identifies the catalogue's files at any depth (path, size and
    modification time) and the model's settings, so saved models are reused
    only for what they were built from."""
    fs, path = file_system(spark, f"{data_dir.rstrip('/')}/tracks.parquet")
    parts = []
    files = fs.listFiles(path, True)
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    settings = [*FEATURES, str(COMPONENTS), str(CLUSTERS), str(SEED)]
    return hashlib.sha1("|".join(sorted(parts) + settings).encode()).hexdigest()[:16]


def index_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the index and models built from this catalogue."""
    return workspace(spark, "tracks", f"index-{catalogue_signature(spark, data_dir)}")


def served_build(spark: SparkSession, root: str) -> str | None:
    """Folder of the build that the pointer under ``root`` names, if any."""
    if current_version(spark, f"{root}/served") is None:
        return None
    return read_current(spark, f"{root}/served").first().build


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index in a folder of its own and serve it.

    Index, centres and feature model change together: a pointer to the new
    folder is written last, so a build that fails changes nothing.
    """
    root = index_root(spark, data_dir)
    build = f"{root}/builds/{new_version_name()}"
    index = build_index(spark, data_dir, build)
    publish(spark.createDataFrame([(build,)], "build string"), f"{root}/served")
    return index


def add_to_index(new: DataFrame, build: str) -> DataFrame:
    """Place valid tracks in the index under ``build`` with its saved models.

    Nothing is fitted, so no other track's score or cluster changes.  Tracks
    whose id the index already has are left as they are.  Additions are kept
    beside the index, so adding costs what is added.  Returns the index rows
    of ``new`` with the distance to their centre.
    """
    spark = new.sparkSession
    model = FeatureModel.from_table(read_current(spark, f"{build}/feature_model"))
    centres = load_centres(spark, f"{build}/centres")
    near = centres.nearest(F.col("scores"))
    placed = project(new, model).join(indexed_tracks(spark, build), "id", "left_anti").select(
        "id", "artists_song", near["index"].cast("int").alias("cluster"), "scores"
    )
    publish(placed, f"{build}/additions")
    spots = spark.createDataFrame(list(enumerate(centres.centres)), "cluster int, centre array<double>")
    return indexed_tracks(spark, build).join(new.select("id"), "id", "left_semi").join(
        F.broadcast(spots), "cluster"
    ).select(
        "id", "artists_song", "scores", "cluster", distance(F.col("scores"), F.col("centre"), COMPONENTS).alias("dist")
    )


def indexed_tracks(spark: SparkSession, build: str) -> DataFrame:
    """Every track of the index under ``build``, later additions included."""
    index = read_current(spark, f"{build}/index")
    added = committed_versions(spark, f"{build}/additions")
    return index.unionByName(spark.read.schema(index.schema).parquet(*added)) if added else index


def index_new_tracks(spark: SparkSession, data_dir: str, new_year: int = 2024) -> DataFrame:
    """Add the tracks released from ``new_year`` on to the index of the older ones.

    The older tracks' models are fitted and saved only when there are none.
    """
    root = f"{index_root(spark, data_dir)}/before-{new_year}"
    valid = valid_tracks(spark, data_dir)
    build = served_build(spark, root)
    if build is None:
        build = f"{root}/builds/{new_version_name()}"
        build_index_of(publish_and_read(valid.where(F.col("year") < new_year), f"{build}/tracks"), build)
        publish(spark.createDataFrame([(build,)], "build string"), f"{root}/served")
    return add_to_index(valid.where(F.col("year") >= new_year), build)


def track_cluster_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, write and serve the clustered index."""
    return refresh_index(spark, data_dir)


def learned_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served clustered index of this catalogue, built when there is none."""
    build = served_build(spark, index_root(spark, data_dir))
    return read_current(spark, f"{build}/index") if build else refresh_index(spark, data_dir)


def learned_centres(spark: SparkSession, data_dir: str) -> Centres:
    """The centres of the served index of this catalogue."""
    learned_index(spark, data_dir)
    return load_centres(spark, f"{served_build(spark, index_root(spark, data_dir))}/centres")


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned centres in score space with their member counts."""
    index = learned_index(spark, data_dir)
    centres = learned_centres(spark, data_dir)
    members = index.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    table = spark.createDataFrame(
        [(i, c) for i, c in enumerate(centres.centres)], "cluster int, centre array<double>"
    )
    return table.join(members, "cluster")


def cluster_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two scores, cluster and label per track: the scatter plot's data."""
    index = learned_index(spark, data_dir)
    return index.select(
        "id", F.get("scores", 0).alias("x"), F.get("scores", 1).alias("y"),
        "cluster", "artists_song",
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, mean distance to the members' mean, and short lists.

    The per-cluster means are at most k rows, so they are broadcast back to
    the members: no shuffle of the rows by cluster, however uneven.
    """
    index = learned_index(spark, data_dir)
    means = index.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.avg(F.get("scores", j)).alias(f"m{j}") for j in range(COMPONENTS)],
    )
    mean_vec = means.select(
        "cluster", "members", F.array(*[F.col(f"m{j}") for j in range(COMPONENTS)]).alias("mean")
    )
    rows = index.join(F.broadcast(mean_vec), "cluster")
    return rows.groupBy("cluster").agg(
        F.first("members").alias("members"),
        F.avg(distance(F.col("scores"), F.col("mean"), COMPONENTS)).alias("mean_dist"),
    ).select(
        "cluster", "members", "mean_dist",
        F.when(F.col("members") < 10, F.col("members")).otherwise(F.lit(0)).cast("bigint").alias("short_lists"),
    )


def cluster_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average raw feature values per cluster beside the overall averages."""
    valid = valid_tracks(spark, data_dir)
    model = feature_model(spark, data_dir)
    clusters = learned_index(spark, data_dir).select("id", "cluster")
    clustered = valid.join(clusters, "id")
    per = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES],
    )
    long = per.select(
        "cluster", "members",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean"),
                     F.lit(float(model.means[i])).alias("overall_mean"))
            for i, f in enumerate(FEATURES)
        ])).alias("p"),
    )
    return long.select("cluster", "p.feature", "members", "p.mean", "p.overall_mean")


def saved_model_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureModel]:
    """Valid tracks projected through the saved feature model."""
    model = feature_model(spark, data_dir)
    return project(valid_tracks(spark, data_dir), model), model


def assign_to_fixed_centres(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Nearest of the scores of the ``k`` smallest-id valid tracks."""
    scores, _ = saved_model_scores(spark, data_dir)
    centres = fixed_centres(scores, k)
    near = centres.nearest(F.col("scores"))
    return scores.select(
        "id", near["index"].cast("int").alias("cluster"), F.sqrt(near["d2"]).alias("dist")
    )


def fixed_centres(scores: DataFrame, k: int = CLUSTERS) -> Centres:
    """The scores of the ``k`` smallest-id tracks (a top-k, at most k rows)."""
    first = scores.orderBy("id").limit(k).collect()
    return Centres([list(r.scores) for r in first])


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, ks=(10, 20, 30, 40, 50, 60, 80, 100)
) -> DataFrame:
    """Cost (within-cluster sum of squares) per cluster count, all fitted together."""
    scores, _ = saved_model_scores(spark, data_dir)
    fitted = fit_all_counts(scores, "scores", ks, seed=SEED)
    rows = [(int(k), fitted[k].k, fitted[k].cost) for k in ks]
    return spark.createDataFrame(rows, "k int, centres int, cost double")


def recommendation_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit everything and replace the index that all recommenders read,
    once the whole fit and write are complete."""
    refresh_index(spark, data_dir)
    return learned_index(spark, data_dir)
