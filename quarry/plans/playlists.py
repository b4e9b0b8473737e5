"""Playlists that move from each track to the nearest one not yet played."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.knn import nearest_neighbours
from quarry.plans import recommend, tracks
from quarry.session import workspace
from quarry.sources.sinks import publish_and_read

LENGTH = 10
NEIGHBOURS = 12  # places listed per place at first; a playlist that has played them all looks further
TIE = 1e-9


def _places(songs: DataFrame, length: int) -> DataFrame:
    """Every distinct vector as a place, with the tracks there that can come next.

    A playlist has played fewer than ``length`` songs when it looks for a track,
    and takes the first unplayed one of a place.  So the first track of each of
    the first ``length`` songs is enough, however many tracks share the vector.
    """
    first = songs.groupBy("song").agg(F.min("no").alias("__song"))
    here = songs.join(first, "song").groupBy("scores", "__song").agg(F.min("no").alias("no"))
    nth = F.row_number().over(Window.partitionBy("scores").orderBy("no"))
    members = here.withColumn("__nth", nth).where(F.col("__nth") <= length).groupBy("scores").agg(
        F.sort_array(F.collect_list(F.struct("no", F.col("__song").alias("song")))).alias("members")
    )
    return members.select(F.get("members", F.lit(0))["no"].alias("place"), "scores", "members")


def _surroundings(seeds: DataFrame, places: DataFrame, k: int, width: int) -> DataFrame:
    """Each seed's place (column ``at``) with its ``k`` nearest places, nearest first.

    The result is laid out by ``at`` in as many partitions as a shuffle has.
    """
    near = nearest_neighbours(seeds.select(F.col("place").alias("at"), "scores"), places.select("place", "scores"),
                              k, width, seed_col="at", id_col="place")
    partitions = int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = near.join(places.select("place", "members"), "place").select("at", "dist", "members")
    return listed.repartition(partitions, "at").groupBy("at").agg(
        F.sort_array(F.collect_list(F.struct("dist", "members"))).alias("near")
    )


def _with_next(lists: DataFrame, surroundings: DataFrame, k: int) -> DataFrame:
    """``lists`` with the ``next`` track, and whether the known neighbours settle it."""
    def unplayed(spot):
        left = F.filter(spot["members"], lambda m: ~F.array_contains("played", m["song"]))
        return F.transform(left, lambda m: F.struct(
            m["no"], m["song"], F.get(spot["members"], F.lit(0))["no"].alias("place"), spot["dist"].alias("dist")
        ))

    open_ = lists.join(surroundings, "at").withColumn("open", F.flatten(F.transform("near", unplayed)))
    nearest = F.get("open", F.lit(0))["dist"] + TIE
    chosen = F.array_min(F.filter("open", lambda n: n["dist"] <= nearest))
    beyond = F.coalesce(F.element_at("near", -1)["dist"] > nearest, F.lit(False))
    return open_.select(*lists.columns, chosen.alias("next"), ((F.size("near") < k) | beyond).alias("settled"))


def playlists(
    seeds: DataFrame, songs: DataFrame, dest: str, length: int = LENGTH, neighbours: int = NEIGHBOURS,
    width: int = tracks.COMPONENTS,
) -> DataFrame:
    """Return ``seed_id, rank, id, step``: up to ``length`` tracks from each seed on.

    ``seeds`` has distinct ``seed_id``; ``songs`` has distinct ``id``, ``song``
    and ``scores``, where releases of one song share ``song``.  No song comes
    twice.  Of tracks equally near the smallest id is taken.  The nearest places
    of the whole catalogue are searched once.  Every step is stored under
    ``dest``, so that each join is planned with the size of what it reads.
    Until the end, tracks go by a number that follows the order of their ids.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        return publish_and_read(table, f"{dest}/{name}")

    songs = stored(songs.orderBy("id").withColumn("no", F.monotonically_increasing_id()), "songs")
    places = stored(_places(songs, length), "places")
    # Kept as laid out, so that a step moves the playlists and not the neighbours.
    near = _surroundings(places, places, neighbours, width).persist(StorageLevel.DISK_ONLY)

    first = songs.groupBy("song").agg(F.min("no").alias("__song"))
    lists = stored(
        seeds.join(songs, seeds["seed_id"] == songs["id"]).join(first, "song")
        .join(places.select("scores", "place"), "scores")
        .select("seed_id", "no", F.col("place").alias("at"), F.array("__song").alias("played"), F.lit(0.0).alias("step")),
        "steps",
    )
    parts = [lists]
    for _ in range(length - 1):
        found = stored(_with_next(lists, near, neighbours), "steps")
        settled, open_, k = found.where("settled"), found.where("not settled"), neighbours
        while not open_.isEmpty():
            k *= 4
            spots = places.join(open_.select(F.col("at").alias("place")).distinct(), "place")
            further = stored(_surroundings(spots, places, k, width), "further")
            again = stored(_with_next(open_.select(*lists.columns), further, k), "steps")
            settled, open_ = settled.unionByName(again.where("settled")), again.where("not settled")
        lists = settled.where("next is not null").select(
            "seed_id", F.col("next.no").alias("no"), F.col("next.place").alias("at"),
            F.array_append("played", F.col("next.song")).alias("played"), F.col("next.dist").alias("step"),
        )
        parts.append(lists)
    near.unpersist()
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out = out.select("seed_id", "no", F.size("played").alias("rank"), "step")
    return out.join(songs.select("no", "id"), "no").select("seed_id", "rank", "id", "step")


def song_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """A playlist of ten for every song that was requested and is catalogued."""
    labels = recommend.saved_labels(spark, data_dir)
    scored = recommend.saved_scores(spark, data_dir)
    songs = publish_and_read(
        scored.join(labels.select("artists_song", F.col("seed_id").alias("song")), "artists_song")
        .select("id", "song", "scores"),
        workspace(spark, "recommender", "songs"),
    )
    asked = recommend.resolve(recommend.requests(spark, data_dir), labels).select("seed_id").dropna().distinct()
    lists = playlists(asked, songs, workspace(spark, "recommender", "playlists"))
    return lists.join(scored.select("id", "artists_song"), "id").select("seed_id", "rank", "id", "artists_song", "step")
