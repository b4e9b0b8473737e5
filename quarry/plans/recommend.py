"""Song recommendations from the clustered index, and their enrichment.

A request names a song label; it resolves to the smallest valid track id
carrying that label.  Requests are reduced to distinct seeds before any
search, so a song that gets a large share of the requests is searched once.
The search is the grid-blocked exact nearest-neighbour join of
:mod:`quarry.operators.knn`, inside the seed's cluster or over the whole
catalogue.  Answers are joined back to the requests at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.track_docs import with_doc_fields
from quarry.operators.firsts import latest_by
from quarry.operators.fuzzy import closest_texts
from quarry.operators.knn import nearest_neighbours
from quarry.plans import tracks
from quarry.session import workspace
from quarry.sources.sinks import current_version, publish_and_read, read_current
from quarry.sources.tables import read_table

RESULTS = 10
GRID_COLUMNS = 5


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed recommendation requests."""
    return read_table(spark, data_dir, "seed_requests")


def label_index(index: DataFrame) -> DataFrame:
    """Per label: the id a lookup resolves to (smallest) and how many ids
    carry it.  Labels compare exactly as stored."""
    return index.groupBy("artists_song").agg(
        F.min("id").alias("seed_id"), F.count(F.lit(1)).cast("int").alias("matches")
    )


def saved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label index of this catalogue's valid tracks, written when there is none."""
    dest = f"{tracks.index_root(spark, data_dir)}/labels"
    if current_version(spark, dest) is None:
        return publish_and_read(label_index(tracks.valid_tracks(spark, data_dir)), dest)
    return read_current(spark, dest)


def resolve(reqs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every request with its seed id (null when unknown) and match count.

    ``labels`` is a stored label index: with no aggregate between its exchange
    and the join, Spark can split the requests of one very popular song.
    Requests without a label skip the join.
    """
    wanted = reqs.select("request_id", "artists_song")
    named = wanted.where(F.col("artists_song").isNotNull()).join(labels, "artists_song", "left")
    unnamed = wanted.where(F.col("artists_song").isNull())
    return named.unionByName(unnamed, allowMissingColumns=True).select(
        "request_id", "artists_song", "seed_id",
        F.coalesce(F.col("matches"), F.lit(0)).alias("matches"),
    )


def seeds_of(resolved: DataFrame, index: DataFrame, with_cluster: bool = True) -> DataFrame:
    """Distinct seeds with their scores (and cluster)."""
    distinct = resolved.where(F.col("seed_id").isNotNull()).select("seed_id").distinct()
    cols = [F.col("id").alias("seed_id"), "scores"] + (["cluster"] if with_cluster else [])
    return distinct.join(index.select(*cols), "seed_id")


def recommend(
    resolved: DataFrame, index: DataFrame, k: int = RESULTS, within_cluster: bool = True,
    approximate: bool = False, width: int = tracks.COMPONENTS,
) -> DataFrame:
    """Top-``k`` per distinct seed, joined back to every request.  ``width``
    is the length of the score vectors."""
    seeds = seeds_of(resolved, index, within_cluster)
    cands = index.select("id", "scores", *(["cluster"] if within_cluster else []))
    nn = nearest_neighbours(
        seeds, cands, k, width,
        group="cluster" if within_cluster else None, approximate=approximate,
    )
    return resolved.where(F.col("seed_id").isNotNull()).select("request_id", "seed_id").join(
        nn, "seed_id"
    )


# --- queries -----------------------------------------------------------------------


def resolve_seed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's label resolved to the smallest matching valid track id."""
    return resolve(requests(spark, data_dir), saved_labels(spark, data_dir))


def duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels carried by two or more valid ids, with the sorted id list."""
    valid = tracks.valid_tracks(spark, data_dir)
    per_label = valid.groupBy("artists_song").agg(
        F.count(F.lit(1)).cast("int").alias("n_ids"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.min("id").alias("resolved_id"),
    )
    return per_label.where(F.col("n_ids") >= 2)


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender job: load the saved index of this catalogue (building
    it when there is none), answer every request, write."""
    index = tracks.learned_index(spark, data_dir)
    return write_recommendations(spark, recommendations_for(spark, data_dir, index))


def recommendations_for(spark: SparkSession, data_dir: str, index: DataFrame) -> DataFrame:
    """Top ten same-cluster tracks for every resolved request, with labels."""
    resolved = resolve(requests(spark, data_dir), saved_labels(spark, data_dir))
    recs = recommend(resolved, index)
    labels = index.select("id", "artists_song")
    return recs.join(labels, "id").select(
        "request_id", "rank", "seed_id", "id", "artists_song", "cluster", "dist"
    )


def write_recommendations(spark: SparkSession, recs: DataFrame) -> DataFrame:
    """Publish the recommendations and return the written table."""
    return publish_and_read(recs, workspace(spark, "recommender", "recommendations"))


def track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest document of each id, decoded."""
    docs = read_table(spark, data_dir, "track_docs")
    latest = latest_by(docs, ["id"], ["fetched_at", "body"])
    return with_doc_fields(latest).select("id", "status", "name", "image_count", "cover_url")


def track_metadata_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, image count and cover address from each track's latest document."""
    return track_metadata(spark, data_dir)


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: recommended tracks and how many resolve to a document."""
    recs = recommendations_for(spark, data_dir, tracks.learned_index(spark, data_dir))
    ok = track_metadata(spark, data_dir).where(F.col("status") == "ok").select(
        "id", F.lit(1).alias("__ok")
    )
    joined = recs.join(ok, "id", "left")
    return joined.groupBy("request_id", "seed_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_recommended"),
        F.count("__ok").cast("int").alias("n_resolved"),
    )


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommendation with its track name, cover address and grid place."""
    recs = recommendations_for(spark, data_dir, tracks.learned_index(spark, data_dir))
    meta = track_metadata(spark, data_dir).select("id", "name", "cover_url")
    cards = recs.join(meta, "id", "left")
    return cards.select(
        "request_id", "rank", "id", "name", "cover_url",
        F.floor((F.col("rank") - 1) / GRID_COLUMNS).cast("int").alias("grid_row"),
        ((F.col("rank") - 1) % GRID_COLUMNS).cast("int").alias("grid_col"),
    )


def saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tracks with their six scores, written when there are none; needs no clusters."""
    dest = f"{tracks.index_root(spark, data_dir)}/scores"
    if current_version(spark, dest) is None:
        return publish_and_read(tracks.saved_model_scores(spark, data_dir)[0], dest)
    return read_current(spark, dest)


def recommend_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations within clusters given by the 50 smallest-id tracks' scores."""
    scores = saved_scores(spark, data_dir)
    centres = tracks.fixed_centres(scores)
    index = centres.assign(scores, "scores")
    resolved = resolve(requests(spark, data_dir), saved_labels(spark, data_dir))
    return recommend(resolved, index).select("request_id", "rank", "seed_id", "id", "dist")


def recommend_global_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top ten over the whole catalogue, ignoring clusters."""
    scores = saved_scores(spark, data_dir)
    resolved = resolve(requests(spark, data_dir), saved_labels(spark, data_dir))
    return recommend(resolved, scores, within_cluster=False).select(
        "request_id", "rank", "seed_id", "id", "dist"
    )


def approx_nearest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top ten over the whole catalogue (no border check)."""
    scores = saved_scores(spark, data_dir)
    resolved = resolve(requests(spark, data_dir), saved_labels(spark, data_dir))
    return recommend(resolved, scores, within_cluster=False, approximate=True).select(
        "request_id", "rank", "id", "dist"
    )


def cluster_recall_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each seed's global top ten share its learned cluster."""
    index = tracks.learned_index(spark, data_dir)
    resolved = resolve(requests(spark, data_dir), saved_labels(spark, data_dir))
    seeds = seeds_of(resolved, index, with_cluster=False)
    nn = nearest_neighbours(seeds, index.select("id", "scores"), RESULTS, tracks.COMPONENTS)
    clusters = index.select("id", "cluster")
    seed_clusters = index.select(F.col("id").alias("seed_id"), F.col("cluster").alias("seed_cluster"))
    tagged = nn.join(clusters, "id").join(seed_clusters, "seed_id")
    per_seed = tagged.groupBy("seed_id").agg(
        F.count(F.lit(1)).cast("int").alias("global_top"),
        F.count_if(F.col("cluster") == F.col("seed_cluster")).cast("int").alias("in_cluster"),
    )
    out = resolved.where(F.col("seed_id").isNotNull()).select("request_id", "seed_id").join(per_seed, "seed_id")
    return out.select(
        "request_id", "seed_id", "global_top", "in_cluster",
        (F.col("in_cluster") / F.col("global_top")).alias("recall"),
    )


def recommend_all_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest same-cluster tracks for every valid track, written."""
    index = tracks.learned_index(spark, data_dir)
    seeds = index.select(F.col("id").alias("seed_id"), "scores", "cluster")
    nn = nearest_neighbours(seeds, index.select("id", "scores", "cluster"), RESULTS, tracks.COMPONENTS, group="cluster")
    out = nn.select("seed_id", "rank", "id", "cluster", "dist")
    return publish_and_read(out, workspace(spark, "recommender", "all_tracks"))


def approx_top_requested_songs(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested labels from per-partition frequent-item
    summaries (see :func:`quarry.operators.sketches.heavy_hitters`)."""
    from quarry.operators.sketches import heavy_hitters

    labels = requests(spark, data_dir).where(F.col("artists_song").isNotNull()).select("artists_song")
    return heavy_hitters(labels, "artists_song", n).withColumnRenamed("item", "artists_song")


def seed_label_suggestions(spark: SparkSession, data_dir: str, max_edits: int = 3) -> DataFrame:
    """For each requested label that no valid track carries: the label most
    likely meant, at most ``max_edits`` typing errors away.

    Case and surrounding spaces do not count as errors.
    """
    key = F.lower(F.trim("artists_song")).alias("key")
    labels = saved_labels(spark, data_dir)
    asked = requests(spark, data_dir).where(F.col("artists_song").isNotNull())
    unknown = publish_and_read(
        asked.groupBy("artists_song").agg(F.count(F.lit(1)).alias("requests"))
        .join(labels, "artists_song", "left_anti").select("artists_song", "requests", key),
        workspace(spark, "recommend", "unknown_labels"),
    )
    known = labels.select(key, "artists_song").groupBy("key").agg(F.min("artists_song").alias("suggestion"))
    close = closest_texts(unknown.select("key").distinct(), known, "key", "suggestion", max_edits)
    return unknown.join(close, "key", "left").select("artists_song", "requests", "suggestion", "edits")


def similar_artists(spark: SparkSession, data_dir: str, k: int = RESULTS) -> DataFrame:
    """For every artist, the ``k`` others whose tracks sound most alike.

    An artist is what stands before the first `` - `` of a label and lies at
    the mean of its tracks' scores.
    """
    scored, _ = tracks.saved_model_scores(spark, data_dir)
    width = tracks.COMPONENTS
    places = scored.groupBy(F.substring_index("artists_song", " - ", 1).alias("artist")).agg(
        F.array(*[F.avg(F.get("scores", j)) for j in range(width)]).alias("scores")
    )
    places = publish_and_read(places, workspace(spark, "recommender", "artists"))
    # One more than asked for, as each artist is its own nearest.
    near = nearest_neighbours(
        places.withColumnRenamed("artist", "seed"), places, k + 1, width, seed_col="seed", id_col="artist"
    ).where("artist <> seed")
    order = Window.partitionBy("seed").orderBy("rank")
    return near.select(
        F.col("seed").alias("artist"), F.row_number().over(order).alias("rank"),
        F.col("artist").alias("similar_artist"), "dist",
    ).where(F.col("rank") <= k)
