"""K-means on array columns: MLlib fits, native expressions assign.

The fit is MLlib's distributed k-means (k-means|| start, then Lloyd
iterations).  Assignment does not go through ``KMeansModel.transform``:
the saved centres (k of them, a model-sized list) become literals and each
row takes the nearest one with a native expression, ties going to the lower
cluster id, so an index can be re-derived from the saved centres alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import nearest_of

# Points compared with the centres at once, so that their distances stay in a processor's cache.
POINTS_AT_ONCE = 2000


@dataclass
class Centres:
    centres: list[list[float]]
    cost: float | None = None

    @property
    def k(self) -> int:
        return len(self.centres)

    def nearest(self, vector: Column) -> Column:
        """Struct ``(d2, index)`` of the nearest centre."""
        return nearest_of(vector, self.centres)

    def assign(self, df: DataFrame, vector: str, cluster: str = "cluster") -> DataFrame:
        near = self.nearest(F.col(vector))
        return df.withColumn(cluster, near["index"].cast("int"))


def fit_kmeans(
    df: DataFrame,
    vector: str,
    k: int = 50,
    seed: int = 1224,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> Centres:
    """Learn up to ``k`` centres of the ``array<double>`` column ``vector``.

    Every Lloyd iteration is a Spark job over the points, so the points are
    cached, in the partitions Spark gives them.
    """
    points = df.select(array_to_vector(F.col(vector)).alias("__v"))
    points = points.persist()
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__v", predictionCol="__c"
    ).fit(points)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    cost = float(model.summary.trainingCost)
    points.unpersist()
    return Centres(centres, cost)


def spread_start(sample: np.ndarray, k: int, rng: np.random.Generator, tries: int = 8) -> np.ndarray:
    """``k`` starting centres from a sample, each likely far from those before it.

    Of ``tries`` draws per centre, the one that lowers the sample's cost most is kept.
    """
    centres = [sample[rng.integers(len(sample))]]
    nearest = ((sample - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and nearest.any():
        drawn = sample[rng.choice(len(sample), tries, p=nearest / nearest.sum())]
        reach = np.minimum(nearest, ((sample[None] - drawn[:, None]) ** 2).sum(axis=2))
        best = int(reach.sum(axis=1).argmin())
        centres.append(drawn[best])
        nearest = reach[best]
    return np.array(centres)


def _nearest_centres(
    points: np.ndarray, fitted: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per cluster count and some points at a time: the count, the points with a 1 behind each, their centres."""
    # The squared distance less the point's own square, which is the same for every centre.
    weights = {k: np.vstack([-2 * c.T, (c**2).sum(axis=1)]) for k, c in fitted.items()}
    for at in range(0, len(points), POINTS_AT_ONCE):
        some = points[at : at + POINTS_AT_ONCE]
        some = np.hstack([some, np.ones((len(some), 1))])
        for k, w in weights.items():
            yield k, some, (some @ w).argmin(axis=1)


def centre_sums(points: np.ndarray, fitted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per cluster count: the sum of each centre's nearest points, and how many they are."""
    sums = {k: np.zeros((len(c), points.shape[1] + 1)) for k, c in fitted.items()}
    for k, some, near in _nearest_centres(points, fitted):
        for j in range(some.shape[1]):
            sums[k][:, j] += np.bincount(near, some[:, j], len(sums[k]))
    return sums


def total_costs(points: np.ndarray, fitted: dict[int, np.ndarray]) -> dict[int, float]:
    """Per cluster count: the squared distances of all points to their nearest centres."""
    costs = dict.fromkeys(fitted, 0.0)
    for k, some, near in _nearest_centres(points, fitted):
        costs[k] += float(((some[:, :-1] - fitted[k][near]) ** 2).sum())
    return costs


def fit_all_counts(
    df: DataFrame, vector: str, ks: Sequence[int], seed: int = 1224, max_iter: int = 100, tol: float = 1e-6,
    sample_rows: int = 20_000,
) -> dict[int, Centres]:
    """Fit k-means for several cluster counts at once, with one scan per iteration.

    Each task adds up its points per centre for all counts, so only sums travel.
    A count is done when no centre moves further than ``tol``.  The start
    comes from a sample of at most about ``sample_rows`` points; everything
    else uses all of them.  An empty input gives no centres.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"points": [np.stack(batch["v"].to_numpy()).astype("float64").tobytes()]})

    points = df.select(F.col(vector).alias("v")).persist()
    total = points.count()
    if not total:
        points.unpersist()
        return {k: Centres([], 0.0) for k in ks}
    drawn = points.sample(min(1.0, sample_rows / total), seed=seed).limit(2 * sample_rows).collect() or points.take(1)
    sample = np.array([r.v for r in drawn])
    width = sample.shape[1]
    packed = points.mapInPandas(pack, "points binary").persist()
    rng = np.random.default_rng(seed)
    centres = {k: spread_start(sample, k, rng) for k in ks}
    moving = set(ks)

    def scan(fitted: dict[int, np.ndarray], measure) -> dict[int, np.ndarray]:
        """What ``measure`` finds per count, added up over all points."""
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = {k: np.zeros(1) for k in fitted}
            for batch in batches:
                for block in batch["points"]:
                    for k, found in measure(np.frombuffer(block).reshape(-1, width), fitted).items():
                        totals[k] = totals[k] + found
            yield pd.DataFrame({"k": list(fitted), "totals": [totals[k].ravel() for k in fitted]})

        cells = packed.mapInPandas(add_up, "k int, totals array<double>").select(
            "k", F.posexplode("totals").alias("at", "value")
        )
        found = cells.groupBy("k", "at").agg(F.sum("value").alias("value")).toPandas()
        return {int(k): part.sort_values("at")["value"].to_numpy() for k, part in found.groupby("k")}

    for _ in range(max_iter):
        for k, sums in scan({k: centres[k] for k in moving}, centre_sums).items():
            sums = sums.reshape(-1, width + 1)
            filled = sums[:, width] > 0
            moved = centres[k].copy()
            moved[filled] = sums[filled, :width] / sums[filled, width:]
            if np.sqrt(((moved - centres[k]) ** 2).sum(axis=1)).max() <= tol:
                moving.discard(k)
            centres[k] = moved
        if not moving:
            break
    costs = {k: float(cost[0]) for k, cost in scan(centres, total_costs).items()}
    packed.unpersist()
    points.unpersist()
    return {k: Centres(centres[k].tolist(), costs[k]) for k in ks}
