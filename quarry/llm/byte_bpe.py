"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

Ranks come from a ``.tiktoken`` file (base64 token and rank per line).  The
merges are recovered from the ranks, tokens are written in the library's
byte-to-character alphabet, and texts are encoded inside Arrow batches.

Texts are cut in front of single spaces between two other characters, where
the split pattern always starts a new match, so the pieces encode as they
would inside the text.  Pieces repeat a lot; each batch encodes only those not
met before, as one text, and the token offsets tell which piece a token
belongs to.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

_PIECE = re.compile(r"(?<=\S) (?=\S)")
_MEMORY = 300_000  # pieces remembered per Python worker
_BATCH_CHARS = 1 << 16
_ROWS = 64  # rows worked on and handed back at a time


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The last pair that byte-pair merging joins to make ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) if a + b != token else len(ranks) for a, b in zip(parts, parts[1:])]
        at = joined.index(min(joined))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A ``tokenizers`` byte-level BPE encoder for a rank file, without special tokens."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    ranks = read_ranks(path)
    letter = byte_alphabet()
    spell = {token: "".join([letter[b] for b in token]) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        if len(token) > 1:
            left, right = merge_of(token, ranks)
            merges.append((spell[left], spell[right]))
    tokenizer = Tokenizer(models.BPE({spell[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


def _is_plain(piece: str) -> bool:
    """True when the piece neither is empty nor starts or ends with white space."""
    return bool(piece) and not piece[0].isspace() and not piece[-1].isspace()


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


class TextEncoder:
    """Encodes texts, remembering the token ids of the pieces it met.

    Pieces are kept without the space in front of them.  Splitting at every
    space is right when all pieces are plain; other texts are cut by pattern
    and remembered apart, since their pieces may end in white space.  Token
    ids are kept as packed 32-bit integers.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.plain: dict[str, bytes] = {}
        self.loose: dict[str, bytes] = {}

    def _learn(self, pieces: list[str], known: dict[str, bytes]) -> None:
        """Encode new pieces as one text and part the tokens by their offsets."""
        encoded = self.tokenizer.encode(" " + " ".join(pieces), add_special_tokens=False)
        packed, starts = _pack(encoded.ids), [start for start, _ in encoded.offsets]
        first, end = 0, 0
        for piece in pieces:
            end += len(piece) + 1
            last = bisect_left(starts, end, first)
            known[piece] = packed[4 * first : 4 * last]
            first = last

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        head, *rest = text.split(" ")
        known = self.plain
        fresh = [p for p in dict.fromkeys(rest) if p not in known]
        if rest and not (_is_plain(head) and all(map(_is_plain, fresh))):
            head, *rest = _PIECE.split(text)
            known = self.loose
            fresh = [p for p in dict.fromkeys(rest) if p not in known]
        if len(known) > _MEMORY:
            known.clear()
            fresh = list(dict.fromkeys(rest))
        batch, size = [], 0
        for piece in fresh:
            batch.append(piece)
            size += len(piece)
            if size > _BATCH_CHARS:
                self._learn(batch, known)
                batch, size = [], 0
        if batch:
            self._learn(batch, known)
        # Only the first piece has no space in front.
        start = _pack(self.tokenizer.encode(head, add_special_tokens=False).ids)
        return np.frombuffer(start + b"".join(map(known.__getitem__, rest)), dtype=np.int32)


def _with_column(
    rows: DataFrame, source: str, target: str, kind: DataType, start: Callable[[], Callable[[pa.Array], pa.Array]]
) -> DataFrame:
    """Add ``target``, made from ``source`` a few rows at a time; other columns stay.

    ``start`` runs once per task and returns the conversion.
    """
    kept = [c for c in rows.columns if c != target or c == source]
    place = kept.index(source)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, make(part.column(place))], names=[*part.schema.names, target]
                )

    schema = StructType([*[rows.schema[c] for c in kept], StructField(target, kind)])
    return rows.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(convert, schema)


def encode_texts(docs: DataFrame, text_col: str, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; null and empty texts give an empty list.

    ``ranks_path`` must be readable on every executor.  Other columns stay;
    a column already called ``ids_col`` is replaced.
    """

    def start():
        encoder = TextEncoder(ranks_path)

        def encode(texts: pa.Array) -> pa.Array:
            lists = [encoder.encode(text.as_py()) for text in texts]
            ends = np.cumsum([0, *map(len, lists)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists)))

        return encode

    return _with_column(docs, text_col, ids_col, ArrayType(IntegerType()), start)


def decode_ids(rows: DataFrame, ids_col: str, ranks_path: str, bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for (null: null).

    Tokens may end inside a character; their bytes are joined before anything
    reads them as text, so such characters come back whole.
    """

    def start():
        token_of = {rank: token for token, rank in read_ranks(ranks_path).items()}.__getitem__

        def decode(lists: pa.Array) -> pa.Array:
            ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
            known = lists.is_valid().to_pylist()
            return pa.array([
                b"".join(map(token_of, ids[first:end].tolist())) if given else None
                for first, end, given in zip(ends, ends[1:], known)
            ], pa.binary())

        return decode

    return _with_column(rows, ids_col, bytes_col, BinaryType(), start)


def as_text(decoded: Column) -> Column:
    """Text of decoded bytes; bytes cut off inside a character become U+FFFD."""
    return F.make_valid_utf8(decoded.cast("string"))
