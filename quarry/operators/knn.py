"""Exact k-nearest-neighbour search in a partition that follows density.

Comparing every seed with every candidate of its group costs the square of
the group size and puts a whole group in one task.  Instead, the space is
halved again and again at the median of its widest axis (a k-d tree).  The
medians come from a bounded sample, so dense regions get small leaves and
sparse ones large leaves, each with about equally many points.  Every
candidate lies in exactly one leaf and is never copied to others.

A seed is answered in two steps:

1. It meets the candidates of its own leaf.  The k-th of them is an upper
   bound of the distance to its k-th neighbour.  A seed whose group has fewer
   than k candidates there looks in ever larger parts of the tree.
2. It meets the candidates of all leaves within that distance.  Leaves are
   judged by the tight box around the group's points in them.

Seeds and points of a leaf are compared inside a task, and only what lies
within the known distance leaves it, at most k points per seed.  So what is
shuffled grows with the seeds and points, not with their pairs.  A leaf that very many
seeds visit is split into pieces by seed.  Of candidates with equal vectors
only the k smallest ids can be in an answer, so the others are left out
before the search: a vector repeated very often costs no more than k of them.

With ``approximate=True`` the second step visits only leaves within a part of
the distance: fewer comparisons, and most neighbours are still found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.session import checkpoint_dir

# Points aimed at in a leaf, as long as the tree is below its largest depth.
POINTS_PER_LEAF = 2048
# At most 4,096 leaves, each set by about 16 points of the sample.
LARGEST_DEPTH = 12
SAMPLE_POINTS = 16 * 2**LARGEST_DEPTH
# Seeds of one leaf that are compared in one piece.
SEEDS_PER_PIECE = 32768
# Distances that a task holds at once.
PAIRS_AT_ONCE = 1 << 20
# Levels of the tree that a seed climbs when it has met too few candidates.
CLIMB = 3
# Part of the distance that an approximate search looks in.
APPROXIMATE_REACH = 0.6
# Places whose seed counts are sent to every task, so that the points aren't shuffled to meet them.
PLACES_SENT = 500_000
_ROUNDING = 1e-9


class SplitTree:
    """Halves of space, numbered from 1; the halves of ``i`` are ``2i`` and ``2i + 1``."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        axes, borders = [0], [0.0]
        parts = [sample]
        for _ in range(depth):
            halves = []
            for part in parts:
                axis = int(np.argmax(part.std(axis=0))) if len(part) else 0
                border = float(np.median(part[:, axis])) if len(part) else 0.0
                axes.append(axis)
                borders.append(border)
                above = part[:, axis] > border
                halves += [part[~above], part[above]]
            parts = halves
        # As one text each: thousands of single literals are slow to plan.
        self._axes = F.split(F.lit(",".join(map(str, axes))), ",").cast("array<int>")
        self._borders = F.split(F.lit(",".join(map(repr, borders))), ",").cast("array<double>")

    def _descend(self, start: Column, step) -> Column:
        if self.depth == 0:
            return start
        return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), start, lambda at, _: step(at))

    def leaf(self, vector: Column) -> Column:
        """The leaf that holds ``vector``."""
        def half(node):
            above = F.get(vector, F.get(self._axes, node)) > F.get(self._borders, node)
            return node * 2 + above.cast("int")

        return self._descend(F.lit(1), half)

    def leaves_within(self, vector: Column, reach: Column) -> Column:
        """Every leaf that may hold points at most ``reach`` from ``vector``."""
        def halves(node):
            x, border = F.get(vector, F.get(self._axes, node)), F.get(self._borders, node)
            low, high = node * 2, node * 2 + 1
            return (
                F.when(x - reach > border, F.array(high))
                .when(x + reach < border, F.array(low))
                .otherwise(F.array(low, high))
            )

        return self._descend(F.array(F.lit(1)), lambda nodes: F.flatten(F.transform(nodes, halves)))


def _vectors(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(float).reshape(-1, width)


def _squares(seeds: np.ndarray, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Squared distances of some seeds at a time to all points, and how far each seed's may be off.

    They come from a matrix product, which is fast but rounds differently from the exact sum.
    """
    middle = points.mean(axis=0) if len(points) else 0.0
    points, seeds = points - middle, seeds - middle
    norms, sizes = (points**2).sum(axis=1), (seeds**2).sum(axis=1)
    right = np.vstack([points.T, norms])
    step = max(1, PAIRS_AT_ONCE // max(1, len(points)))
    for at in range(0, len(seeds), step):
        some = slice(at, at + step)
        left = np.hstack([-2 * seeds[some], np.ones((len(seeds[some]), 1))])
        yield some, left @ right + sizes[some, None], _ROUNDING**1.25 * (sizes[some] + norms.max(initial=0.0))


def _meet(
    seeds: DataFrame, points: DataFrame, place: list[str], seed_col: str, answer, schema: StructType, few_places: bool
) -> DataFrame:
    """Run ``answer`` on the seeds and the points of each place; a crowd of seeds is parted."""
    crowds = seeds.groupBy(*place).agg(
        F.ceil(F.count(F.lit(1)) / SEEDS_PER_PIECE).cast("int").alias("__pieces")
    )
    if few_places:
        crowds = F.broadcast(crowds)
    dealt = seeds.join(crowds, place).withColumn(
        "__piece", F.pmod(F.xxhash64(seed_col), F.col("__pieces")).cast("int")
    ).drop("__pieces")
    met = points.join(crowds, place).withColumn(
        "__piece", F.explode(F.sequence(F.lit(0), F.col("__pieces") - 1))
    ).drop("__pieces")

    def part(rows: pa.Table) -> pa.Table:
        is_seed = pc.is_valid(rows["__sv"])
        return answer(rows.filter(is_seed), rows.filter(pc.invert(is_seed)))

    both = dealt.unionByName(met, allowMissingColumns=True)
    return both.groupBy(*place, "__piece").applyInArrow(part, schema)


def _kth_distances(
    seeds: DataFrame, points: DataFrame, place: list[str], k: int, width: int, seed_col: str, few_places: bool
) -> DataFrame:
    """``seeds`` with ``__kth``, no less than the distance to the k-th point of their place; null with fewer points."""
    schema = StructType([*seeds.drop("__node").schema, StructField("__kth", DoubleType())])

    def measure(seeds: pa.Table, points: pa.Table) -> pa.Table:
        found = np.full(len(seeds), np.nan)
        if len(points) >= k:
            for some, squares, off in _squares(_vectors(seeds["__sv"], width), _vectors(points["__cv"], width)):
                kth = np.partition(squares, k - 1, axis=1)[:, k - 1]
                found[some] = np.sqrt(np.maximum(kth, 0.0) + off)
        return seeds.select(schema.names[:-1]).append_column("__kth", pa.array(found, from_pandas=True))

    return _meet(seeds, points.select(*place, "__cv"), place, seed_col, measure, schema, few_places)


def _closest(
    seeds: DataFrame, points: DataFrame, place: list[str], k: int, width: int, seed_col: str, id_col: str,
    kept: list[str], few_places: bool,
) -> DataFrame:
    """The nearest points per seed and place, at most ``k`` and none beyond ``__kth``: ``kept``, id and ``dist``."""
    schema = StructType([*[seeds.schema[c] for c in kept], points.schema[id_col], StructField("dist", DoubleType())])

    def choose(seeds: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by(id_col)  # so that of equally near points the smaller id comes first
        from_, to = _vectors(seeds["__sv"], width), _vectors(points["__cv"], width)
        limit = seeds["__kth"].to_numpy()
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for some, squares, off in _squares(from_, to):
            seed, point = np.nonzero(squares <= (limit[some] ** 2 + off)[:, None])
            seed += some.start
            total = np.zeros(len(seed))
            for j in range(width):
                total += (from_[seed, j] - to[point, j]) ** 2
            dist = np.sqrt(total)
            order = np.lexsort((point, dist, seed))
            seed, point, dist = seed[order], point[order], dist[order]
            near = np.arange(len(seed)) - np.searchsorted(seed, seed) < k
            parts.append((seed[near], point[near], dist[near]))
        seed, point, dist = map(np.concatenate, zip(*parts))
        columns = [*[seeds[c].take(pa.array(seed)) for c in kept], points[id_col].take(pa.array(point)), pa.array(dist)]
        return pa.table(columns, names=schema.names)

    return _meet(seeds, points.select(*place, id_col, "__cv"), place, seed_col, choose, schema, few_places)


def nearest_neighbours(
    seeds: DataFrame,
    candidates: DataFrame,
    k: int,
    width: int,
    group: str | None = None,
    vector: str = "scores",
    seed_col: str = "seed_id",
    id_col: str = "id",
    approximate: bool = False,
) -> DataFrame:
    """Top ``k`` candidates per seed by (Euclidean distance, id).

    ``seeds`` has ``seed_col``, ``vector`` and optionally ``group``;
    ``candidates`` has ``id_col``, ``vector`` and the same ``group``.  Only
    candidates of the seed's group are considered.  Seeds must be distinct.
    Returns ``seed_col, rank, id_col, dist`` (plus ``group``).
    """
    checkpoint_dir(seeds.sparkSession)
    groups = [group] if group else []

    alike = Window.partitionBy(*groups, vector).orderBy(id_col)
    kept = (
        candidates.select(id_col, F.slice(vector, 1, width).alias("__cv"), *groups, F.row_number().over(alike).alias("__nth"))
        .where(F.col("__nth") <= k)
        .drop("__nth")
        .checkpoint()
    )
    n = kept.count()
    depth = min(LARGEST_DEPTH, max(0, math.ceil(math.log2(max(n, 1) / POINTS_PER_LEAF))))
    sample = kept.select("__cv").sample(min(1.0, SAMPLE_POINTS / max(n, 1)), seed=1).collect() if depth else []
    tree = SplitTree(np.array([r[0][:width] for r in sample], dtype=float).reshape(-1, width), depth)

    points = kept.withColumn("__leaf", tree.leaf(F.col("__cv"))).checkpoint()
    pending = seeds.select(seed_col, F.slice(vector, 1, width).alias("__sv"), *groups).withColumn(
        "__leaf", tree.leaf(F.col("__sv"))
    ).checkpoint()

    place = [*groups, "__leaf"]
    few_places = points.select(*place).union(pending.select(*place)).distinct().count() <= PLACES_SENT

    # Step 1: how far to look.
    reaches = []
    for height in [*range(0, depth, CLIMB), depth]:
        node = F.shiftright("__leaf", height)
        met = _kth_distances(
            pending.withColumn("__node", node), points.withColumn("__node", node), [*groups, "__node"],
            k, width, seed_col, few_places,
        ).checkpoint()
        part = APPROXIMATE_REACH if approximate and height == 0 else 1.0
        reaches.append(met.where("__kth is not null").withColumn("__reach", F.col("__kth") * part + _ROUNDING))
        pending = met.where("__kth is null").drop("__kth")
        if pending.isEmpty():
            break
    # Groups with fewer than k candidates are searched whole.
    looking = pending.withColumns({"__kth": F.lit(math.inf), "__reach": F.lit(math.inf)})
    for known in reaches:
        looking = looking.unionByName(known)

    # Step 2: the leaves within reach.
    boxes = points.groupBy(*place).agg(
        *[F.min(F.get("__cv", j)).alias(f"__lo{j}") for j in range(width)],
        *[F.max(F.get("__cv", j)).alias(f"__hi{j}") for j in range(width)],
    )
    away = F.lit(0.0)
    for j in range(width):
        x = F.get("__sv", j)
        beside = F.greatest(F.col(f"__lo{j}") - x, x - F.col(f"__hi{j}"), F.lit(0.0))
        away = away + beside * beside
    visits = (
        looking.withColumnRenamed("__leaf", "__home")
        .withColumn("__leaf", F.explode(tree.leaves_within(F.col("__sv"), F.col("__reach"))))
        .join(F.broadcast(boxes) if few_places else boxes, place)
        .where((F.sqrt(away) <= F.col("__reach")) | (F.col("__leaf") == F.col("__home")))
        .select(seed_col, "__sv", "__kth", *place)
    )
    nearest = _closest(visits, points, place, k, width, seed_col, id_col, [seed_col, *groups], few_places)
    order = Window.partitionBy(seed_col).orderBy("dist", id_col)
    return (
        nearest.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(seed_col, *groups, "rank", id_col, "dist")
    )
