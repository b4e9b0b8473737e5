"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint is the bitwise majority of its word shingles'
hashes.  Distinct fingerprints are partitioned by a vantage-point tree: each
inner node holds a reference fingerprint and a radius, and a fingerprint goes
to the inner shard when it lies within the radius, to the outer one
otherwise.  By the triangle inequality two fingerprints within ``max_bits``
can only be parted by a border that passes within ``max_bits`` of both, so
fingerprints just outside a radius are also sent to the inner shard.  Every
close pair therefore meets in some leaf, where it is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import stage, text_mark

_HASH_SEED = 42
_BLOCK = 1 << 16
_BROADCAST_ROWS = 1_000_000  # one number a row: some tens of megabytes
_BYTE_OFFSETS = 256 * np.arange(8)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, as a signed integer."""
    import xxhash

    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    total = len(words) - width + 1
    digest = xxhash.xxh64_digest
    seen = np.zeros(8 * 256, dtype=np.int64)  # how often each of a hash's 8 bytes has each value
    while raw := b"".join([digest(s, _HASH_SEED) for s in islice(shingles, _BLOCK)]):
        values = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        seen += np.bincount(values.ravel(), minlength=8 * 256)
    ones = (seen.reshape(8, 256) @ _BITS_OF_BYTE).ravel()  # from the highest bit to the lowest
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (long) of a text column; null and blank texts give 0."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


@dataclass(frozen=True)
class VantageTree:
    """Inner nodes as parallel arrays; a negative child ``-1 - leaf`` is a leaf."""

    points: np.ndarray  # uint64 reference fingerprints
    radii: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    segments: np.ndarray  # per leaf: pieces an overfull leaf is compared in
    root: int

    def route(self, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, positions)`` of all leaves each fingerprint must visit."""
        pending = [(self.root, np.arange(len(prints)))]
        while pending:
            node, rows = pending.pop()
            if len(rows) == 0:
                continue
            if node < 0:
                yield -1 - node, rows
                continue
            far = np.bitwise_count(prints[rows] ^ self.points[node]).astype(np.int16)
            pending.append((int(self.inner[node]), rows[far <= self.radii[node] + reach]))
            pending.append((int(self.outer[node]), rows[far > self.radii[node]]))


def spread_patterns(prints: np.ndarray, count: int) -> np.ndarray:
    """Reference patterns from whose distance varies most: the signs of the principal bit directions."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    _, directions = np.linalg.eigh(np.cov(bits.T.astype(float)))
    signs = np.packbits(directions.T[::-1][:count] > 0, axis=1, bitorder="little")
    return np.ascontiguousarray(signs).view("<u8").ravel().astype(np.uint64)


def build_tree(
    sample: np.ndarray, total: int, reach: int, leaf_size: int, seed: int = 7
) -> VantageTree:
    """Grow a tree from sampled distinct fingerprints standing for ``total`` of them.

    A node's reference and radius are those that leave the least comparing to
    do, counting the overlap, out of some sampled fingerprints and the
    patterns along which the node's fingerprints spread most.  A node that no
    border improves stays one leaf and is compared in segments.
    """
    rng = np.random.default_rng(seed)
    weight = total / max(len(sample), 1)
    points, radii, inner, outer, segments = [], [], [], [], []

    def leaf(rows: np.ndarray) -> int:
        segments.append(max(1, int(np.ceil(len(rows) * weight / (8 * leaf_size)))))
        return -len(segments)

    def grow(rows: np.ndarray) -> int:
        if len(rows) * weight <= leaf_size or len(rows) < 32:
            return leaf(rows)
        best = None
        probe = rows if len(rows) <= 4096 else rng.choice(rows, 4096, replace=False)
        for at in np.concatenate((rng.choice(rows, 8, replace=False), spread_patterns(probe, 16))):
            far = np.bitwise_count(probe ^ at)
            share = np.cumsum(np.bincount(far, minlength=65 + reach)) / len(probe)
            inside, outside = share[reach:], 1 - share[: len(share) - reach]
            work = inside**2 + outside**2
            radius = int(np.argmin(work))
            if best is None or work[radius] < best[0]:
                best = (work[radius], at, radius)
        if best[0] > 0.95:
            return leaf(rows)
        node = len(points)
        points.append(best[1])
        radii.append(best[2])
        inner.append(0)
        outer.append(0)
        far = np.bitwise_count(rows ^ best[1])
        inner[node] = grow(rows[far <= best[2] + reach])
        outer[node] = grow(rows[far > best[2]])
        return node

    root = grow(sample)
    return VantageTree(
        np.array(points, dtype=np.uint64), np.array(radii, dtype=np.int16),
        np.array(inner, dtype=np.int64), np.array(outer, dtype=np.int64),
        np.array(segments, dtype=np.int64), root,
    )


def leaf_links(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Hang each fingerprint with a close partner on one member of its group.

    Each fingerprint is compared once with those not yet reached, so memory
    stays linear however many pairs a dense group has.
    """
    left = np.unique(prints)
    members, roots = [], []
    while len(left):
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= reach
            if near.any():
                found = left[near]
                left = left[~near]
                frontier.extend(found)
                members.append(found)
                roots.append(np.full(len(found), root, dtype=np.uint64))
    if not members:
        return np.array([], dtype=np.uint64), np.array([], dtype=np.uint64)
    return np.concatenate(members), np.concatenate(roots)


def close_fingerprints(
    prints: DataFrame, max_bits: int = 3, leaf_size: int | None = None, sample_size: int = 100_000
) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` of each other.

    ``prints`` has one column ``print`` of distinct longs.  The links span
    the groups of close fingerprints; they are not every pair.  The tree is
    grown from at most ``sample_size`` fingerprints; all of them are routed
    and compared.  Leaves hold ``leaf_size`` fingerprints, by default 32 times
    the square root of their number: smaller leaves compare less but repeat
    more fingerprints on both sides of a border.
    """
    total = prints.count()
    leaf_size = leaf_size or max(2048, int(32 * total**0.5))
    share = min(1.0, 1.2 * sample_size / max(total, 1))
    drawn = prints if share == 1.0 else prints.sample(share, seed=11)
    sample = drawn.limit(sample_size).toPandas()["print"].to_numpy("int64").view(np.uint64)
    tree = build_tree(np.sort(sample), total, max_bits, leaf_size)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy("int64").view(np.uint64)
            for leaf, rows in tree.route(values, max_bits):
                found = values[rows]
                pieces = int(tree.segments[leaf])
                own = (found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(pieces)
                for other in range(pieces):
                    low, high = np.minimum(own, other), np.maximum(own, other)
                    yield pd.DataFrame({
                        "leaf": leaf, "low": low.astype("int32"), "high": high.astype("int32"),
                        "print": found.view(np.int64),
                    })

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = leaf_links(group["print"].to_numpy("int64").view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Comparing costs far more than its few bytes suggest, so leaves get tasks by number.
    tasks = min(2000, len(tree.segments))
    return (
        prints.select("print")
        .mapInPandas(route, "leaf long, low int, high int, print long")
        .repartition(tasks, "leaf", "low", "high")
        .groupBy("leaf", "low", "high")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 3, max_bits: int = 3,
) -> DataFrame:
    """Return ``(id, fingerprint, component_id, text_mark)``, one row per input row.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included.  Null, empty and blank texts have
    fingerprint 0 and link like any other.  Rows with a null id belong to
    their group but never name it (alone, their component is null).
    """
    marked = stage(
        docs.select(
            F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark"),
            fingerprint(F.col(text_col), shingle_words).alias("print"),
        ),
        "fingerprints",
    )
    firsts = stage(
        marked.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
        "distinct-fingerprints",
    )
    linked = connected_components(close_fingerprints(firsts.select("print"), max_bits))
    rooted = firsts.join(linked, F.col("print") == F.col("node"), "left").where(
        "copies > 1 or component is not null"
    ).select("print", "first", F.coalesce("component", "print").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("name"))
    named = rooted.join(names, "root").select("print", "name")
    return marked.join(named, "print", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("name", "id").alias("component_id"),
        F.col("mark").alias("text_mark"),
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Columns stay as they are.  Of rows that share the smallest id, and of a
    group without any id, one row stays.
    """
    # Rows can repeat in full, so each gets a number, written down to stay the same.
    numbered = stage(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents"
    )
    marked = stage(
        numbered.select(
            "row", F.col("doc")[id_col].alias("id"), fingerprint(F.col("doc")[text_col], shingle_words).alias("print")
        ),
        "fingerprints",
    )
    firsts = stage(
        marked.groupBy("print").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")),
        "distinct-fingerprints",
    )
    linked = connected_components(close_fingerprints(firsts.select("print"), max_bits))
    kept = (
        firsts.join(linked, F.col("print") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "print").alias("root"))
        .agg(F.min("first").alias("first"))
        .select("first.row")
    )
    dropped = stage(marked.select("row").join(kept, "row", "left_anti"), "dropped")
    if dropped.count() <= _BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
