"""Nearest vectors by inner product, through a layered neighbour graph per shard.

Distinct vectors are dealt into shards of a bounded size.  Each shard gets a
hierarchical navigable small-world graph, kept as flat neighbour arrays in one
table row.  Every query walks the graph of every shard, from the few vectors
of the top layer down to the layer that has them all; the shards' results are
then merged.

The largest inner product becomes the smallest angle once every vector gets
one more component that brings all lengths of its shard to the same value.
Distances decide the walk only; scores are inner products of the original
vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import stage

_SHARD_BYTES = 4 << 20  # vectors of one shard
_QUERIES = 20_000  # that one task takes through one shard
_BLOCK = 1024  # vectors linked together
_WALKERS = 256  # queries that walk at the same time


def level_out(vectors: np.ndarray) -> np.ndarray:
    """Add a component that gives all rows the length of the longest one, and scale that to 1."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    top = squares.max()
    rest = np.sqrt(np.maximum(top - squares, 0))
    return np.column_stack((vectors, rest)).astype("float32") / np.float32(np.sqrt(top))


def spread_links(points: np.ndarray, centre: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Choose at most ``degree`` neighbours per row of ``near`` that lie in different directions.

    Rows of ``near`` hold candidates of the points ``centre``, -1 for none.  A
    candidate is passed over when a chosen one is nearer to it than the centre
    is; free places then go to the nearest of those.
    """
    rows, width = near.shape
    found = points[near]
    likeness = np.einsum("rwd,rd->rw", found, points[centre])
    likeness[near < 0] = -np.inf
    order = np.argsort(-likeness, axis=1, kind="stable")
    near, likeness = np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)
    found = points[near]
    between = found @ found.transpose(0, 2, 1)
    chosen = np.zeros((rows, width), dtype=bool)
    for i in range(width):
        blocked = (chosen & (between[:, i] > likeness[:, i, None])).any(axis=1)
        chosen[:, i] = ~blocked & (near[:, i] >= 0) & (chosen.sum(axis=1) < degree)
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(near, rank, 1)


def build_layer(points: np.ndarray, members: np.ndarray, degree: int, width: int) -> np.ndarray:
    """Neighbour array of one layer: a row per member, with positions in ``members``, -1 for none.

    Members enter in order.  Each is linked to earlier ones, and they are
    linked back, so early links span the whole layer.
    """
    own = points[members]
    links = np.full((len(own), degree), -1, dtype=np.int32)
    for first in range(0, len(own), _BLOCK):
        block = np.arange(first, min(first + _BLOCK, len(own)))
        likeness = own[block] @ own[: block[-1] + 1].T
        likeness[np.arange(likeness.shape[1]) >= block[:, None]] = -np.inf
        size = min(width, likeness.shape[1])
        near = np.argpartition(-likeness, size - 1, axis=1)[:, :size].astype(np.int32)
        near[np.take_along_axis(likeness, near, 1) == -np.inf] = -1
        forward = spread_links(own, block, near, degree // 2)
        links[block, : forward.shape[1]] = forward
        ends, starts = forward.ravel(), np.repeat(block, forward.shape[1]).astype(np.int32)
        ends, starts = ends[ends >= 0], starts[ends >= 0]
        if not len(ends):
            continue
        # The nearest newcomers of each earlier member compete with its present links.
        order = np.lexsort((-np.einsum("ij,ij->i", own[ends], own[starts]), ends))
        ends, starts = ends[order], starts[order]
        targets, begin, counts = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(begin, counts)
        fresh = np.full((len(targets), width), -1, dtype=np.int32)
        fits = place < width
        fresh[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = starts[fits]
        for at in range(0, len(targets), _BLOCK):
            some = slice(at, at + _BLOCK)
            both = np.concatenate((links[targets[some]], fresh[some]), axis=1)
            links[targets[some]] = spread_links(own, targets[some], both, degree)
    return links


def build_graph(vectors: np.ndarray, degree: int = 16, width: int = 48, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers ``(members, neighbours)`` from the top to the bottom one, which has all vectors."""
    points = level_out(vectors)
    draws = np.random.default_rng(seed).random(len(points))
    height = np.floor(-np.log(1 - draws) / np.log(degree)).astype(int)
    height[0] = height.max()
    layers = []
    for layer in range(height[0], -1, -1):
        members = np.flatnonzero(height >= layer).astype(np.int32)
        layers.append((members, build_layer(points, members, 2 * degree if layer == 0 else degree, width)))
    return layers


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, breadth: int) -> np.ndarray:
    """Best-first search in one layer; positions found, best first, -1 for none."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)  # the last place is for -1
    seen[:, -1] = True
    best = np.full((len(queries), breadth), -1, dtype=np.int32)
    best[:, : start.shape[1]] = start
    likeness = np.einsum("rwd,rd->rw", points[best], queries)
    likeness[best < 0] = -np.inf
    seen[rows, best] = True
    open_ = best >= 0
    while open_.any():
        step = np.argsort(np.where(open_, -likeness, np.inf), axis=1)[:, :4]
        going = np.take_along_axis(open_, step, 1)
        np.put_along_axis(open_, step, False, 1)
        near = np.where(going[:, :, None], links[np.take_along_axis(best, step, 1)], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        added = np.einsum("rwd,rd->rw", points[near], queries)
        added[near < 0] = -np.inf
        best, likeness = np.concatenate((best, near), 1), np.concatenate((likeness, added), 1)
        open_ = np.concatenate((open_, near >= 0), 1)
        keep = np.argpartition(-likeness, breadth - 1, axis=1)[:, :breadth]
        best, likeness, open_ = (np.take_along_axis(part, keep, 1) for part in (best, likeness, open_))
    order = np.argsort(-likeness, axis=1, kind="stable")
    return np.take_along_axis(best, order, 1)


def search_graph(
    vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, breadth: int
) -> np.ndarray:
    """Numbers of the vectors found for each query, nearest first, -1 for none."""
    points = level_out(vectors)
    units = np.column_stack((queries, np.zeros(len(queries)))).astype("float32")
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = []
    for at in range(0, len(units), _WALKERS):
        some = units[at : at + _WALKERS]
        entry = np.zeros((len(some), 1), dtype=np.int32)  # the first vector is in every layer
        for depth, (members, links) in enumerate(layers):
            last = depth == len(layers) - 1
            spots = np.searchsorted(members, entry).astype(np.int32)
            best = _walk(points[members], links, some, spots, breadth if last else 4)
            entry = members[best[:, :1]]
        found.append(np.where(best >= 0, members[best], -1))
    return np.concatenate(found)


def _rows(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("float64")


def _usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_by_product(
    rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    breadth: int = 128, degree: int = 16,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)``: the ``k`` nearest other rows of each query row.

    ``is_query`` marks the query rows; every row but the query's own is a
    candidate.  ``score`` is the inner product; ties go to the smaller id.
    A wider ``breadth`` finds more of the true neighbours and takes longer.
    Rows with a null id, and vectors that are null, empty, zero or hold null
    or non-finite components, take no part.  Vectors must have one length.

    Of equal vectors, only the ``k + 1`` smallest ids can be among anyone's
    nearest ``k``, so the graph holds each vector once with those ids.
    """
    usable = stage(
        rows.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "usable-vectors",
    )
    same = Window.partitionBy("vector").orderBy("id")
    distinct = stage(
        usable.select("id", "vector").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "searched-vectors",
    )
    measured = distinct.select(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    shards = max(1, -(-measured["n"] * 4 * (measured["width"] or 1) // _SHARD_BYTES))
    asked = usable.where("asks").select("id", "vector")
    parts = max(1, -(-asked.count() // _QUERIES))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = _rows(group["vector"])
        layers = build_graph(vectors, degree)
        return pd.DataFrame({
            "shard": group["shard"].iloc[:1], "vectors": [vectors.tobytes()], "ids": [group["ids"].tolist()],
            "members": [[m.tobytes() for m, _ in layers]], "links": [[n.tobytes() for _, n in layers]],
        })

    id_type = usable.schema["id"].dataType.simpleString()
    graphs = stage(
        distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
        .groupBy("shard").applyInPandas(
            build, f"shard int, vectors binary, ids array<array<{id_type}>>, members array<binary>, links array<binary>"
        ),
        "vector-graphs",
    )

    def search(graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        index, asked = graph.iloc[0], _rows(queries["vector"])
        ids = index["ids"]
        vectors = np.frombuffer(index["vectors"]).reshape(len(ids), -1)
        layers = []
        for members, links in zip(index["members"], index["links"]):
            members = np.frombuffer(members, np.int32)
            layers.append((members, np.frombuffer(links, np.int32).reshape(len(members), -1)))
        found = search_graph(vectors, layers, asked, max(breadth, k + 1))[:, : k + 1]
        row, place = np.nonzero(found >= 0)
        number = found[row, place]
        scores = (vectors[number] * asked[row]).sum(axis=1)
        copies = np.array([len(ids[i]) for i in number])
        return pd.DataFrame({
            "query_id": np.repeat(queries["id"].to_numpy()[row], copies),
            "id": [own for i in number for own in ids[i]], "score": np.repeat(scores, copies),
        })

    # A shard meets the queries in parts, so no task gets them all.
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    served = graphs.select("*", part)
    sent = asked.select(
        "id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("asked_part"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("asked_shard"),
    )
    found = served.groupBy("shard", "part").cogroup(sent.groupBy("asked_shard", "asked_part")).applyInPandas(
        search, f"query_id {id_type}, id {id_type}, score double"
    ).where("id <> query_id")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
