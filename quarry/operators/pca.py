"""Scaling and principal components, fitted with Spark aggregates.

Two aggregate passes over the rows give the count and means, then the sums
of centred cross-products for every pair of features (the numerically
stable two-pass method); the sample covariance and standard deviations
follow.  The covariance of the scaled features follows exactly, since
scaling multiplies feature i by a constant f_i:
cov(f_i x_i, f_j x_j) = f_i f_j cov(x_i, x_j).
The d x d eigendecomposition then runs on the driver; d is the number of
features, so the model stays small however many rows there are.

Scaling divides by the sample standard deviation without centring, and
projection multiplies the scaled row by the loadings, again without
centring, as MLlib's ``StandardScaler`` and ``PCA`` do by default.  Each
component is signed so that its largest-magnitude loading is positive (on a
tie within 1e-12 the lowest feature position decides), which makes the
model reproducible.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import dot_rows

SIGN_TIE = 1e-12


def _pair(i: int, j: int) -> str:
    return f"__cov_{i}_{j}"


def orient(vectors: np.ndarray) -> np.ndarray:
    """Sign each column so its largest-magnitude entry is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        mags = np.abs(col)
        top = int(np.flatnonzero(mags >= mags.max() - SIGN_TIE)[0])
        if col[top] < 0:
            out[:, j] = -col
    return out


@dataclass
class FeatureModel:
    """Fitted scaler and principal components of ``features``."""

    features: list[str]
    n: int
    means: list[float]
    stddevs: list[float | None]
    scale_factors: list[float | None]
    eigenvalues: list[float] = field(default_factory=list)
    # components[j] is the j-th unit eigenvector (one loading per feature).
    components: list[list[float]] = field(default_factory=list)

    @property
    def width(self) -> int:
        return len(self.features)

    # --- transforms ---------------------------------------------------------

    def scaled_columns(self) -> list[Column]:
        return [
            F.col(f).cast("double") * F.lit(float(s if s is not None else float("nan")))
            for f, s in zip(self.features, self.scale_factors)
        ]

    def raw_array(self) -> Column:
        return F.array(*[F.col(f).cast("double") for f in self.features])

    def scaled_array(self) -> Column:
        return F.array(*self.scaled_columns())

    def scores(self, k: int) -> Column:
        """The first ``k`` component scores of each row (not centred)."""
        return dot_rows(self.scaled_columns(), self.components[:k])

    # --- variance -----------------------------------------------------------

    def ratios(self) -> list[float]:
        lam = np.clip(np.asarray(self.eigenvalues, dtype=float), 0.0, None)
        total = lam.sum()
        return list(lam / total) if total > 0 else [0.0] * len(lam)

    def chosen_components(self, threshold: float = 0.7) -> int:
        """Components whose cumulative ratio is <= threshold (slack 1e-12)."""
        cumulative = np.cumsum(self.ratios())
        return int(np.sum(cumulative <= threshold + SIGN_TIE))

    # --- persistence --------------------------------------------------------

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "FeatureModel":
        return cls(**json.loads(text))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per feature: scaler parameters and its loadings."""
        rows = []
        for i, f in enumerate(self.features):
            rows.append((
                f, i, self.n, self.means[i], self.stddevs[i], self.scale_factors[i],
                [float(c[i]) for c in self.components],
                float(self.eigenvalues[i]) if i < len(self.eigenvalues) else None,
            ))
        return spark.createDataFrame(
            rows,
            "feature string, position int, n bigint, mean double, stddev double, "
            "scale_factor double, loadings array<double>, eigenvalue double",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "FeatureModel":
        rows = sorted(df.collect(), key=lambda r: r.position)
        d = len(rows[0].loadings) if rows else 0
        return cls(
            features=[r.feature for r in rows],
            n=rows[0].n if rows else 0,
            means=[r.mean for r in rows],
            stddevs=[r.stddev for r in rows],
            scale_factors=[r.scale_factor for r in rows],
            eigenvalues=[r.eigenvalue for r in rows if r.eigenvalue is not None],
            components=[[r.loadings[j] for r in rows] for j in range(d)],
        )


def _means(df: DataFrame, features: list[str]) -> tuple[int, list[float | None]]:
    x = [F.col(f).cast("double") for f in features]
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)]).first()
    return int(row["n"]), [row[f"m{i}"] for i in range(len(features))]


def centred_products(df: DataFrame, features: list[str], means: list[float]) -> np.ndarray:
    """sum_r (x_r - m)(x_r - m)^T as a d x d matrix, in one aggregate pass.

    With the exact means subtracted first (the two-pass method), the sums
    are plain ``sum`` aggregates: numerically stable, mergeable across tasks
    and cheap to generate code for.
    """
    d = len(features)
    centred = df.select(*[
        (F.col(f).cast("double") - F.lit(float(means[i]))).alias(f"c{i}")
        for i, f in enumerate(features)
    ])
    aggs = [
        F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(_pair(i, j))
        for i in range(d) for j in range(i, d)
    ]
    row = centred.agg(*aggs).first()
    out = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            out[i, j] = out[j, i] = row[_pair(i, j)] or 0.0
    return out


def fit_feature_model(df: DataFrame, features: list[str]) -> FeatureModel:
    """Fit the scaler and the full-rank components in two passes over ``df``:
    the means, then the centred cross-products (sample covariance)."""
    d = len(features)
    rows = df.select(*features)
    own_cache = not rows.storageLevel.useMemory and not rows.storageLevel.useDisk
    if own_cache:
        rows = rows.persist()
    n, means = _means(rows, features)
    if n < 2:
        if own_cache:
            rows.unpersist()
        return FeatureModel(list(features), n, means, [None] * d, [None] * d)
    cov = centred_products(rows, features, means) / (n - 1)
    if own_cache:
        rows.unpersist()
    sds = [float(np.sqrt(max(cov[i, i], 0.0))) for i in range(d)]
    factors = [0.0 if s == 0 else 1.0 / s for s in sds]
    model = FeatureModel(list(features), n, means, sds, factors)
    f = np.array(factors)
    scaled = cov * np.outer(f, f)
    values, vectors = np.linalg.eigh(scaled)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], orient(vectors[:, order])
    model.eigenvalues = [float(v) for v in values]
    model.components = [[float(v) for v in vectors[:, j]] for j in range(d)]
    return model


def fit_scaler(df: DataFrame, features: list[str]) -> FeatureModel:
    """Count, means and sample standard deviations only, without a feature matrix."""
    n, means = _means(df, features)
    if n < 2:
        return FeatureModel(list(features), n, means, [None] * len(features), [None] * len(features))
    squares = df.agg(*[
        F.sum((F.col(f).cast("double") - F.lit(float(means[i]))) ** 2).alias(f"s{i}")
        for i, f in enumerate(features)
    ]).first()
    sds = [float(np.sqrt(squares[f"s{i}"] / (n - 1))) for i in range(len(features))]
    return FeatureModel(list(features), n, means, sds, [0.0 if s == 0 else 1.0 / s for s in sds])


def variance_table(spark: SparkSession, model: FeatureModel) -> DataFrame:
    """Each component's variance ratio, running total and total percent.

    The running total is a window over components; there is one row per
    feature, so the single window partition stays model-sized.
    """
    ratios = model.ratios()
    df = spark.createDataFrame(
        [(i + 1, float(r)) for i, r in enumerate(ratios)], "component int, ratio double"
    )
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return df.select(
        "component",
        "ratio",
        F.sum("ratio").over(w).alias("cumulative"),
        (F.sum("ratio").over(everything) * 100).alias("total_percent"),
    )


def subspace_iteration(
    df: DataFrame,
    model: FeatureModel,
    k: int,
    oversample: int = 10,
    tol: float = 1e-10,
    max_passes: int = 200,
    seed: int = 1224,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Leading ``k`` components by block power iteration with Rayleigh-Ritz.

    Never forms the d x d covariance: each pass computes
    C V = (1/(n-1)) sum_r (y_r - m)(y_r - m)^T V over the scaled rows y_r for
    a block of b = k + oversample vectors.  Every task multiplies its own
    rows with numpy (one d x b partial product per task) and Spark sums the
    partials by cell, so a pass costs one scan and d x b numbers per task.
    Passes stop when the oriented leading vectors move by less than ``tol``;
    vectors that still move after ``max_passes`` passes are an error.
    Returns (eigenvalues, vectors d x k, passes).
    """
    d = model.width
    b = min(d, k + oversample)
    rng = np.random.default_rng(seed)
    v, _ = np.linalg.qr(rng.standard_normal((d, b)))
    f = [0.0 if s is None else s for s in model.scale_factors]
    centred = [
        (F.col(name).cast("double") - F.lit(float(model.means[i]))) * F.lit(float(f[i]))
        for i, name in enumerate(model.features)
    ]
    rows = df.select(*[c.alias(f"y{i}") for i, c in enumerate(centred)])
    n = model.n
    previous = None
    passes = 0
    values = np.zeros(b)
    for passes in range(1, max_passes + 1):
        block = v.copy()

        def partial(batches, block=block):
            acc = np.zeros((d, b))
            for pdf in batches:
                y = pdf.to_numpy(dtype=float)
                acc += y.T @ (y @ block)
            yield pd.DataFrame({
                "i": np.repeat(np.arange(d), b).astype("int32"),
                "j": np.tile(np.arange(b), d).astype("int32"),
                "v": acc.ravel(),
            })

        sums = rows.mapInPandas(partial, "i int, j int, v double").groupBy("i", "j").agg(
            F.sum("v").alias("v")
        ).collect()
        cv = np.zeros((d, b))
        for r in sums:
            cv[r.i, r.j] = r.v
        cv /= n - 1
        # Rayleigh-Ritz on the block, then re-orthonormalise.
        h = v.T @ cv
        h = (h + h.T) / 2
        ritz_values, ritz_vectors = np.linalg.eigh(h)
        order = np.argsort(ritz_values)[::-1]
        values = ritz_values[order]
        v, _ = np.linalg.qr(cv @ ritz_vectors[:, order])
        current = orient(v[:, :k])
        if previous is not None and np.max(np.abs(current - previous)) < tol:
            break
        previous = current
    else:
        raise RuntimeError(f"the leading components had not settled after {max_passes} passes")
    return values[:k], orient(v[:, :k]), passes
