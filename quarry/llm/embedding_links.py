"""Near-duplicate embeddings through a pivot-permutation index.

A sample of vectors serves as pivots.  Each vector is described by its
nearest pivots in order, and inverted lists gather the vectors that name a
pivot.  Vectors close to each other rank the pivots alike, so a close pair
meets in the list of some shared pivot; the number of pivots they share
chooses the candidates, which are then verified by cosine in double precision.
The more pivots there are, the more of them each vector names: among many
pivots two close vectors agree less often on the few nearest ones.

Equal vectors are merged before anything is sent to a list.  A pair that
shares several pivots counts only in the list of the smallest one.  Lists are
compared in tiles, and a very long list is shared out between tasks, so no
pair table ever exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import stage

_TILE = 1024
_LIST_ROWS = 50_000  # longer lists are compared in segments by several tasks


def _unit_rows(packed, width: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), dtype="<f8" if width < 0 else "<f4").astype(np.float64)
    rows = rows.reshape(len(packed), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(vector, dtype: str) -> bytes | None:
    """Bytes of a usable vector; None when null, zero or not finite throughout."""
    if vector is None or len(vector) == 0:
        return None
    values = np.asarray(vector, dtype="float64")  # null components become NaN
    if not np.isfinite(values).all() or not values.any():
        return None
    return values.astype(dtype).tobytes()


def spread_pivots(drawn: np.ndarray, closest: float) -> np.ndarray:
    """Drop drawn vectors whose cosine with an earlier one exceeds ``closest``.

    Members of one dense group would rank several pivots from their own midst
    at random; one pivot per group gives them the same description.
    """
    kept = np.ones(len(drawn), dtype=bool)
    for i in range(len(drawn)):
        if kept[i]:
            kept[i + 1 :] &= drawn[i + 1 :] @ drawn[i] <= closest
    return drawn[kept]


def naming_depth(pivots: int) -> int:
    """How many nearest pivots a vector names, so that close pairs share one whatever their number."""
    return min(pivots, max(4, 1 + int(np.ceil(np.log2(pivots) / 2))))


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Numbers of the ``depth`` nearest pivots of each row, nearest first."""
    likeness = units @ pivots.T
    names = np.argpartition(-likeness, depth - 1, axis=1)[:, :depth]
    order = np.argsort(-np.take_along_axis(likeness, names, axis=1), axis=1, kind="stable")
    return np.take_along_axis(names, order, axis=1).astype("int32")


def list_links(
    units: np.ndarray, names: np.ndarray, pivot: int, own: np.ndarray, copies: np.ndarray,
    threshold: float, min_shared: int, across: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Link counts and group roots of one list's members.

    ``names`` holds each member's nearest pivots, ``own`` its id and
    ``copies`` how many rows have its vector.  ``across`` (0 or 1 per member)
    limits the counting to pairs from different segments.
    """
    n = len(units)
    counts, root = np.zeros(n, dtype=np.int64), np.arange(n)
    smaller = np.where(names < pivot, names, -1)
    for a in range(0, n, _TILE):
        for b in range(a, n, _TILE):
            i, j = np.nonzero(units[a : a + _TILE] @ units[b : b + _TILE].T >= threshold)
            i, j = i + a, j + b
            later = i < j
            i, j = i[later], j[later]
            if not len(i):
                continue
            same = names[i][:, :, None] == names[j][:, None, :]
            near = same.any(axis=2).sum(axis=1) >= min_shared
            first = ~((smaller[i][:, :, None] == names[j][:, None, :]).any(axis=2).any(axis=1))
            if across is not None:
                first &= across[i] != across[j]
            i, j, first = i[near], j[near], first[near]
            counts += np.bincount(i[first], copies[j[first]], n).astype(np.int64)
            counts += np.bincount(j[first], copies[i[first]], n).astype(np.int64)
            # Hang both ends on the smaller root until nothing moves.
            while True:
                low = np.minimum(root[i], root[j])
                before = root.copy()
                np.minimum.at(root, root[i], low)
                np.minimum.at(root, root[j], low)
                root = root[root]
                if np.array_equal(before, root):
                    break
    while not np.array_equal(root, root[root]):
        root = root[root]
    return counts, own[root]


def link_embeddings(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
    nearest: int | None = None, min_shared: int = 1, max_pivots: int = 16_384,
) -> DataFrame:
    """Return ``(id, n_links, component_id, kept)``, one row per input row.

    Two rows link when the cosine of their vectors is at least ``threshold``
    and their ``nearest`` pivots have ``min_shared`` in common; by default
    ``nearest`` grows with the number of pivots.  Nothing below the threshold
    is linked.  ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the row that has it.  Null, zero and
    non-finite vectors link with nothing.  Vectors must have one length.
    """
    element = rows.schema[vector_col].dataType.elementType.simpleString()
    dtype, width = ("<f4", 1) if element == "float" else ("<f8", -1)

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return pd.Series([_pack(v, dtype) for v in vectors], dtype=object)

    keyed = rows.select(F.col(id_col).alias("id"), packed(F.col(vector_col)).alias("packed"))
    keyed = stage(
        keyed.select("id", "packed", F.when(F.col("packed").isNotNull(), F.sha2("packed", 256)).alias("mark")),
        "vectors",
    )
    distinct = stage(
        keyed.where("packed is not null and id is not null")
        .groupBy("mark")
        .agg(F.min("id").alias("own"), F.count("*").alias("copies"), F.min_by("packed", "id").alias("packed")),
        "distinct-vectors",
    )
    total = distinct.count()
    wanted = int(min(max_pivots, max(16, 2 * np.sqrt(total))))
    drawn = distinct.select("packed").sample(min(1.0, 1.5 * wanted / max(total, 1) + 0.01), seed=5)
    sample = [bytes(r["packed"]) for r in drawn.limit(wanted).collect()] or [np.ones(1, dtype).tobytes()]
    sample = _unit_rows(sample, width)
    pivots = spread_pivots(sample, threshold - 0.1)
    depth = min(nearest or naming_depth(len(pivots)), len(pivots))
    # A long list is cut into segments; each pair of segments is one task's work.
    lengths = np.bincount(nearest_pivots(sample, pivots, depth).ravel(), minlength=len(pivots))
    pieces = np.ceil(lengths * (total / len(sample)) / _LIST_ROWS).clip(1).astype("int32")

    def name_pivots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.iloc[at : at + 2048]
                names = nearest_pivots(_unit_rows(part["packed"], width), pivots, depth)
                yield part.assign(names=list(names), pieces=list(pieces[names]))

    described = distinct.select("own", "copies", "packed").mapInPandas(
        name_pivots, "own long, copies long, packed binary, names array<int>, pieces array<int>"
    )
    listed = described.select(
        "own", "copies", "packed", "names", F.explode(F.arrays_zip("names", "pieces")).alias("list")
    ).select(
        "own", "copies", "packed", "names", F.col("list.names").alias("pivot"),
        F.pmod(F.xxhash64("own"), F.col("list.pieces")).cast("int").alias("segment"),
        F.explode(F.sequence(F.lit(0), F.col("list.pieces") - 1)).alias("other"),
    )
    tiled = listed.select(
        "own", "copies", "packed", "names", "pivot", "segment",
        F.least("segment", "other").alias("low"), F.greatest("segment", "other").alias("high"),
    )

    def compare(key, group: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = key
        across = None if low == high else (group["segment"].to_numpy() == high).astype("int8")
        own = group["own"].to_numpy()
        order = np.argsort(own, kind="stable")
        group, own = group.iloc[order], own[order]
        counts, roots = list_links(
            _unit_rows(group["packed"], width), np.stack(group["names"].to_numpy()), pivot, own,
            group["copies"].to_numpy(), threshold, min_shared, None if across is None else across[order],
        )
        found = pd.DataFrame({"own": own, "links": counts, "root": roots})
        return found[(found["links"] > 0) | (found["root"] != found["own"])]

    found = stage(
        # Lists cost far more to compare than their bytes suggest, so they get tasks by number.
        tiled.repartition(min(2000, len(pivots)), "pivot", "low", "high")
        .groupBy("pivot", "low", "high").applyInPandas(compare, "own long, links long, root long"),
        "vector-links",
    )
    groups = connected_components(found, "own", "root")
    counted = found.groupBy("own").agg(F.sum("links").alias("links"))
    result = (
        distinct.select("mark", "own", "copies")
        .join(counted, "own", "left")
        .join(groups, F.col("own") == F.col("node"), "left")
        .select(
            "mark",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "own").alias("component"),
        )
    )
    component = F.coalesce("component", "id")
    return keyed.select("id", "mark").join(result, "mark", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
