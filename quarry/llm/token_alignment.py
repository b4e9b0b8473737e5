"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte
the text is cut into groups; every pair of tokens within a group is linked.
The shared ends are found by a galloping intersection: for each end of the
shorter list, an exponential and then a binary search in the longer one.  The
ranks of two neighbouring shared ends slice a group out of both token lists,
and the rank differences give its size.

Texts are cut in front of single spaces between two other characters, where
both tokenizers always start a new token.  Pieces repeat a lot, so each is
encoded and aligned once while a Python worker remembers it.

How many documents hold a pair is a corpus-wide figure.  Documents are worked
on in blocks, and a block sends each of its distinct pairs only once, so the
links themselves never travel between tasks.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType,
)

from quarry.llm.staging import stage

# How the byte-level tokenizer parts a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S) (?=\S)")
_MEMORY = 300_000  # pieces remembered per Python worker
_BATCH_CHARS = 1 << 16
_BLOCK_PIECES = 1_000_000  # piece occurrences that share one block
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def shared_ends(short: Sequence[int], long: Sequence[int]) -> list[tuple[int, int]]:
    """Ranks ``(in short, in long)`` of the values that both ascending lists hold."""
    found, low, last = [], 0, len(long) - 1
    for rank, end in enumerate(short):
        step = 1
        while low + step <= last and long[low + step] < end:
            low += step
            step *= 2
        low = bisect_left(long, end, low, min(low + step, last) + 1)
        if low > last:
            break
        if long[low] == end:
            found.append((rank, low))
    return found


def aligned_ranks(a_ends: Sequence[int], b_ends: Sequence[int]) -> list[tuple[int, int]]:
    """Ranks in both lists of the ends they share; the shorter list drives the search."""
    if len(a_ends) <= len(b_ends):
        return shared_ends(a_ends, b_ends)
    return [(a, b) for b, a in shared_ends(b_ends, a_ends)]


def _is_plain(piece: str) -> bool:
    """True when the piece neither is empty nor starts or ends with white space."""
    return bool(piece) and not piece[0].isspace() and not piece[-1].isspace()


class PieceAligner:
    """Encodes text pieces with both tokenizers and remembers how their tokens align.

    A piece stands for itself with a space in front.  Pieces are numbered as
    they are met.  For each, ``groups`` holds the rendered groups (None when a
    tokenizer does not give the bytes back), ``sizes`` the numbers of A tokens,
    B tokens, groups and links, and ``links`` packed pairs of 64-bit integers:
    a token pair (A id times 2^32 plus B id) and how often it is linked.
    """

    def __init__(self, ranks_path: str, piece_model_path: str):
        import sentencepiece
        import tiktoken

        from quarry.llm.byte_bpe import read_ranks

        ranks = read_ranks(ranks_path)
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model_path)
        self.a_bytes = {rank: token for token, rank in ranks.items()}
        self.b_bytes = []
        for piece in map(self.b.id_to_piece, range(self.b.get_piece_size())):
            byte = _BYTE_PIECE.fullmatch(piece)
            self.b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.digits = list(map(str, range(max(max(ranks.values()) + 1, len(self.b_bytes)))))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.loose: dict[str, int] = {}  # pieces with white space at an end
        self.groups: list[str | None] = []
        self.sizes: list[tuple[int, int, int, int]] = []
        self.links: list[bytes] = []

    def _add(self, known: dict[str, int], piece: str, groups: str | None, sizes: tuple, links: bytes) -> None:
        known[piece] = len(self.groups)
        self.groups.append(groups)
        self.sizes.append(sizes)
        self.links.append(links)

    def _learn(self, pieces: list[str], known: dict[str, int]) -> None:
        """Encode and align new pieces as one text; all its inner piece ends are shared ends."""
        text = " ".join(pieces)
        a_ids = self.a.encode_ordinary(" " + text)
        b_ids = self.b.encode(text)
        whole = b" " + text.encode()
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            if len(pieces) == 1:
                self._add(known, pieces[0], None, (0, 0, 0, 0), b"")
            else:  # find the pieces that do not come back
                half = len(pieces) // 2
                self._learn(pieces[:half], known)
                self._learn(pieces[half:], known)
            return
        a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        ranks, digits = iter(aligned_ranks(a_ends, b_ends)), self.digits
        a0 = b0 = end = 0
        for piece in pieces:
            end += 1 + len(piece.encode())
            first_a, first_b = a0, b0
            groups, linked, n_links = [], [], 0
            for a1, b1 in ranks:
                a1, b1 = a1 + 1, b1 + 1
                links = (a1 - a0) * (b1 - b0)
                if links == 1:
                    a, b = a_ids[a0], b_ids[b0]
                    groups.append(f"{digits[a]}|{digits[b]}")
                    linked += (a << 32 | b, 1)
                else:
                    left, right = a_ids[a0:a1], b_ids[b0:b1]
                    groups.append(f"{','.join([digits[a] for a in left])}|{','.join([digits[b] for b in right])}")
                    if links <= 16:
                        for a in left:
                            for b in right:
                                linked += (a << 32 | b, 1)
                    else:  # long groups repeat tokens
                        right = Counter(right).items()
                        for a, n in Counter(left).items():
                            for b, m in right:
                                linked += (a << 32 | b, n * m)
                n_links += links
                a0, b0 = a1, b1
                if a_ends[a0 - 1] == end:
                    break
            sizes = (a0 - first_a, b0 - first_b, len(groups), n_links)
            self._add(known, piece, ";".join(groups), sizes, array("q", linked).tobytes())

    def pieces_of(self, text: str) -> list[int]:
        """Numbers of the pieces that make up a text."""
        pieces, known = text.split(" "), self.numbers
        fresh = [p for p in dict.fromkeys(pieces) if p not in known]
        if not all(map(_is_plain, fresh)):
            pieces = _CUT.split(text)
            fresh = [p for p in dict.fromkeys(pieces) if p not in known]
            for piece in fresh:  # white space at an end must not meet another piece
                if not _is_plain(piece) and piece not in self.loose:
                    self._learn([piece], self.loose)
            fresh = [p for p in fresh if p not in self.loose]
        batch, size = [], 0
        for piece in fresh:
            batch.append(piece)
            size += len(piece)
            if size > _BATCH_CHARS:
                self._learn(batch, self.numbers)
                batch, size = [], 0
        if batch:
            self._learn(batch, self.numbers)
        return [self.numbers[p] if p in self.numbers else self.loose[p] for p in pieces]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several runs, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def summarise_block(aligner: PieceAligner, documents: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, dict]:
    """Renumber the pieces of a block, add up each document's sizes, and count the documents that link a pair."""
    used, spots = np.unique(np.concatenate(documents), return_inverse=True)
    used, spots = used.tolist(), spots.astype("int32")
    firsts = np.cumsum([0, *map(len, documents)])[:-1]
    renumbered = np.split(spots, firsts[1:])
    totals = np.add.reduceat(np.array([aligner.sizes[i] for i in used])[spots], firsts)
    packed = [aligner.links[i] for i in used]
    table = np.frombuffer(b"".join(packed), dtype=np.int64).reshape(-1, 2)
    sizes = np.array([len(p) // 16 for p in packed], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    pairs, link = np.unique(table[:, 0], return_inverse=True)
    held = np.zeros(len(pairs), dtype=np.int32)
    for pieces in renumbered:
        own = np.unique(pieces)
        held[np.unique(link[_spans(starts[own], sizes[own])])] += 1
    return renumbered, totals, {
        "pairs": pairs, "held": held, "link": link.astype("int32").tobytes(),
        "times": table[:, 1].tobytes(), "sizes": sizes.astype("int32").tobytes(),
    }


def align_tokens(
    docs: DataFrame, ranks_path: str, piece_model_path: str, id_col: str = "doc_id", text_col: str = "text",
    digest: bool = False,
) -> DataFrame:
    """Return the aligned token groups of every document, one row per input row.

    A is the byte-level tokenizer of a ``.tiktoken`` rank file, given the text
    with a space in front; B is the SentencePiece model, which adds that space
    itself.  Strings of special tokens are plain text to both.  Both files must be readable
    on every executor.  ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``;
    with ``digest`` it is the lower-case hex SHA-256 of that string, which
    keeps large results small.  ``n_a``, ``n_b``, ``n_groups`` and ``n_links``
    count tokens, groups and linked pairs.  The count of a pair is the number
    of documents that hold it linked: ``count_sum`` adds it up over the
    document's links, and ``n_best`` counts the links whose count is the
    highest any pair with the same A token has, ties included.

    Null and empty texts, and texts that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty ``groups``.  Repeated
    rows count as documents of their own.
    """

    fields = [
        StructField("block", LongType()), StructField("row", LongType()), StructField("id", docs.schema[id_col].dataType),
        *[StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")],
        StructField("groups", StringType()), StructField("pieces", BinaryType()),
        StructField("pairs", ArrayType(LongType())), StructField("held", ArrayType(IntegerType())),
        *[StructField(c, BinaryType()) for c in ("link", "times", "sizes")],
    ]
    names = [f.name for f in fields]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = PieceAligner(ranks_path, piece_model_path)
        part, number, place = TaskContext.get().partitionId() << 32, 0, 0
        rows: list[dict] = []
        aligned: list[dict] = []
        documents: list[np.ndarray] = []
        waiting, id_type = 0, None

        def close() -> pa.RecordBatch:
            if documents:
                renumbered, totals, summary = summarise_block(aligner, documents)
                for row, pieces, total in zip(aligned, renumbered, totals.tolist()):
                    row |= dict(zip(("n_a", "n_b", "n_groups", "n_links"), total), pieces=pieces.tobytes())
                rows.append({"block": part + number, **summary})
            kinds = [
                pa.int64(), pa.int64(), id_type, *[pa.int64()] * 4, pa.string(), pa.binary(), pa.list_(pa.int64()),
                pa.list_(pa.int32()), *[pa.binary()] * 3,
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array([row.get(name) for row in rows], kind) for name, kind in zip(names, kinds)], names=names
            )

        for batch in batches:
            id_type = batch.schema.field(0).type
            for own, text in zip(batch.column(0), batch.column(1)):
                row = {"block": part + number, "row": part + place, "id": own.as_py(), "groups": ""}
                row |= dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), 0)
                place += 1
                text = text.as_py()
                if text:
                    pieces = aligner.pieces_of(text)
                    groups = [aligner.groups[i] for i in pieces]
                    if None not in groups:
                        listed = ";".join(groups)
                        row["groups"] = sha256(listed.encode()).hexdigest() if digest else listed
                        aligned.append(row)
                        documents.append(np.array(pieces))
                        waiting += len(pieces)
                rows.append(row)
                full = len(aligner.groups) > _MEMORY
                if full or waiting >= _BLOCK_PIECES or len(rows) >= 100_000:
                    yield close()
                    rows, aligned, documents, waiting, number = [], [], [], 0, number + 1
                    if full:
                        aligner.forget()
        if rows:
            yield close()

    aligned = stage(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, StructType(fields)),
        "aligned-tokens",
    )
    blocks = aligned.where("pairs is not null")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "found")).select(
        "block", "at", F.col("found.pairs").alias("pair"), F.col("found.held").alias("held")
    )
    # An A token has at most as many partners as tokenizer B has tokens.
    mates = Window.partitionBy(F.shiftright("pair", 32))
    counted = stage(
        listed.groupBy("pair").agg(F.sum("held").alias("total"))
        .select("pair", "total", (F.col("total") == F.max("total").over(mates)).alias("best")),
        "pair-counts",
    )
    answers = listed.join(counted, "pair").select(F.col("block").alias("asked_by"), "at", "total", "best")

    def add_up(work: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        summary = work[work["link"].notna()].iloc[0]
        link, sizes = np.frombuffer(summary["link"], "int32"), np.frombuffer(summary["sizes"], "int32")
        times = np.frombuffer(summary["times"], "int64")
        value = np.zeros((len(answers), 2), dtype=np.int64)
        value[answers["at"].to_numpy()] = answers[["best", "total"]].to_numpy(dtype=np.int64)
        # Every piece has at least one link, so no run is empty.
        per_piece = np.add.reduceat(value[link] * times[:, None], np.cumsum(sizes) - sizes)
        docs = work[work["pieces"].notna()]
        sums = [per_piece[np.frombuffer(p, "int32")].sum(axis=0) for p in docs["pieces"]]
        best, total = np.array(sums).reshape(-1, 2).T
        return pd.DataFrame({"row": docs["row"], "n_best": best, "count_sum": total})

    documents = aligned.where("pairs is null")
    work = documents.where("pieces is not null").select(
        "block", "row", "pieces", *[F.lit(None).cast("binary").alias(c) for c in ("link", "times", "sizes")]
    ).unionByName(blocks.select(
        "block", F.lit(-1).cast("long").alias("row"), F.lit(None).cast("binary").alias("pieces"),
        "link", "times", "sizes",
    ))
    sums = work.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInPandas(
        add_up, "row long, n_best long, count_sum long"
    )
    return documents.join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups",
    )
