"""Document quality by a text classifier and hierarchical empirical Bayes.

A logistic model over character and word statistics gives each document's own
evidence.  Grouped sums of that evidence give a posterior for every host and
for every path below it: paths are shrunk toward their host and hosts toward
the corpus mean, by an amount estimated from how much hosts (paths) really
differ.  A document's score combines its own evidence with its site's odds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage, text_mark, without_rows

_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b"|",
    b"#$%&*@^~=+_", b".,;:!?'\"-", b"<>{}[]()\\/",
)
_CLASS_OF_BYTE = np.zeros(256, dtype=np.int64)  # class 0: everything else
for _number, _members in enumerate(_GROUPS, start=1):
    _CLASS_OF_BYTE[list(_members)] = _number
_CLASS_OF_BYTE[128:] = 1  # bytes of other letters
N_FEATURES = len(_GROUPS) + 4


def text_features(text: str | None) -> list[float]:
    """Share of each character class, length, mean word length and share of distinct words."""
    data = (text or "").encode("utf-8")
    if not data:
        return [0.0] * N_FEATURES
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    shares = np.bincount(_CLASS_OF_BYTE, counts, minlength=len(_GROUPS) + 1) / len(data)
    words = data.split()
    n = max(len(words), 1)
    return [*shares.tolist(), float(np.log1p(len(data))) / 10, len(data) / n / 10, len(set(words)) / n]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (the intercept last) of a ridge logistic regression by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge * 1e-2)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        move = np.linalg.solve(curve, slope)
        w += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-6:
            break
    return w


def _logit(p: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(inside / (1 - inside))


def _prior_strength(groups: DataFrame, mean: Column) -> float:
    """How many documents a group's prior is worth, by the method of moments.

    ``groups`` has sums ``good`` of ``n`` probabilities with square sums
    ``squares``; ``mean`` is each group's parent mean.
    """
    within = (F.col("squares") - F.col("good") ** 2 / F.col("n")) / F.greatest(F.col("n") - 1, F.lit(1))
    row = groups.select(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2).alias("spread"),
        F.sum(within).alias("noise"), F.sum(within * F.col("n")).alias("within"), F.sum("n").alias("n"),
    ).first()
    if not row["n"]:
        return 1.0
    between = max(row["spread"] - row["noise"], 0.0) / row["n"]
    return float(min(max(row["within"] / row["n"] / max(between, 1e-9), 1.0), 1e6))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    host_col: str = "source", path_col: str = "lang", label_col: str = "quality", max_labelled: int = 20_000,
) -> DataFrame:
    """Return ``(id, text_mark, evidence, host_quality, path_quality, quality_score, keep)`` per row.

    The text classifier learns from at most ``max_labelled`` labelled rows;
    site posteriors use all documents.  ``keep`` means a score of at least
    0.5.  Null and empty texts are scored as empty; null hosts and paths form
    groups of their own; without labels every document scores 0.5.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    measured = stage(
        docs.select(
            F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark"),
            F.col(host_col).alias("host"), F.col(path_col).alias("path"),
            features(F.col(text_col)).alias("features"),
        ),
        "text-features",
    )
    graded = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label is not null")
    share = min(1.0, 1.2 * max_labelled / max(graded.count(), 1))
    taught = graded.sample(share, seed=3).join(measured, "id").select("features", "label").limit(max_labelled)
    taught = taught.toPandas()
    weights = np.zeros(N_FEATURES + 1)
    if len(taught):
        weights = fit_logistic(np.stack(taught["features"].to_numpy()), taught["label"].to_numpy(float))
    odds = sum((F.col("features")[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    scored = measured.select("id", "mark", "host", "path", (1 / (1 + F.exp(-odds))).alias("evidence"))

    paths = stage(
        scored.groupBy("host", "path").agg(
            F.sum("evidence").alias("good"), F.sum(F.col("evidence") ** 2).alias("squares"),
            F.count("*").cast("double").alias("n"),
        ),
        "path-evidence",
    )
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("good", "squares", "n")])
    total = hosts.select(F.sum("good") / F.sum("n")).first()[0]
    total = 0.5 if total is None else total
    strength = _prior_strength(hosts, F.lit(total))
    hosts = hosts.select(
        F.col("host").alias("site"), (F.col("good") / F.col("n")).alias("host_mean"),
        ((F.col("good") + strength * total) / (F.col("n") + strength)).alias("host_quality"),
    )
    nested = paths.join(hosts, F.col("host").eqNullSafe(F.col("site")))
    strength = _prior_strength(nested, F.col("host_mean"))
    sites = stage(
        nested.select(
            F.col("site"), F.col("path").alias("place"), "host_quality",
            ((F.col("good") + strength * F.col("host_quality")) / (F.col("n") + strength)).alias("path_quality"),
        ),
        "site-quality",
    )
    same = F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("place"))
    combined = _logit(F.col("evidence")) + _logit(F.col("path_quality")) - _logit(F.lit(total))
    return scored.join(sites, same).select(
        F.col("id").alias(id_col), F.col("mark").alias("text_mark"), "evidence", "host_quality", "path_quality",
        (1 / (1 + F.exp(-combined))).alias("quality_score"),
        (combined >= 0).alias("keep"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the rows whose quality score is under 0.5; columns stay as they are."""
    scores = score_quality(docs, labels, id_col, text_col, **settings)
    dropped = scores.where("not keep").select(F.col(id_col).alias("id"), F.col("text_mark").alias("mark"))
    return without_rows(docs, dropped, id_col, text_col)
