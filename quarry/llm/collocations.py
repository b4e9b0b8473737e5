"""Phrases whose words occur together far more often than apart.

Phrases are counted by dynamic itemset counting.  The corpus is dealt into
shards, scanned one after the other in a cycle.  Words are counted from the
first scan on.  As soon as both parts that a longer phrase overlaps (all but
its last word, all but its first) have reached the threshold, the phrase is
counted too, until it has met every shard once.  So phrases of several lengths
are counted in the same scan, and every count is exact.

What has reached the threshold is told to the scans by a table of fixed size
that holds, per hash value, the scan in which that happened.  Phrases that
share a value with a frequent one are counted needlessly and then dropped;
a larger ``table_bits`` makes that rarer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import stage, stage_parts

_NEVER = 255
_FLUSH_WORDS = 4_000_000  # words counted together in a task
_CHUNK = 1 << 22  # bytes of a text that are parted at a time
_GAP = 1  # number of the end of a piece; words follow, 0 is nothing

# A-Z become lower case, tabs become spaces, and what ends a piece a line feed.
_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)


class Words(dict):
    """Numbers words as they are met and keeps a hash of each."""

    def __init__(self):
        super().__init__({b"": 0, b"\n": _GAP})
        self.hashes = [0, 0]

    def __missing__(self, word: bytes) -> int:
        import xxhash

        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number

    def read(self, text: str) -> list[np.ndarray]:
        """Word numbers of a text, with a gap after every piece."""
        data, parts, at = text.encode().translate(_FOLD), [], 0
        while at < len(data):
            end = data.find(b" ", at + _CHUNK) if len(data) > at + _CHUNK else -1
            end = len(data) if end < 0 else end
            found = data[at:end].replace(b"\n", b" \n ").split(b" ")
            numbers = np.fromiter(map(self.__getitem__, found), np.int32, len(found))
            parts.append(numbers[numbers > 0])
            at = end
        return [*parts, np.array([_GAP], np.int32)]


def _mix(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from the hash of all but its last word and that word's."""
    mixed = (prefix ^ (prefix >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _slot(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _codes(words: np.ndarray, at: np.ndarray, length: int, size: int) -> np.ndarray:
    """One number per phrase starting at ``at``, equal for equal phrases only."""
    codes, top = words[at].astype(np.int64), size
    for i in range(1, length):
        if top > 2**62 // size:
            codes = np.unique(codes, return_inverse=True)[1]
            top = len(codes) + 1
        codes, top = codes * size + words[at + i], top * size
    return codes


def distinct_phrases(
    words: np.ndarray, at: np.ndarray, length: int, starts: np.ndarray, size: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Words, counts and first scans of the distinct phrases starting at ``at``.

    ``words`` are below ``size``, and equal phrases have equal ``starts``.  If a
    phrase and its start fit into one number, the numbers are sorted alone and
    read back: that is many times faster than sorting positions along with them.
    """
    used = np.zeros(size, bool)
    for i in range(length):
        used[words[at + i]] = True
    listed, scans = np.flatnonzero(used), int(starts.max()) + 1
    if len(listed) ** length * scans > 2**62:
        _, first, counts = np.unique(_codes(words, at, length, size), return_index=True, return_counts=True)
        return [words[at[first] + i] for i in range(length)], counts, starts[first]
    place = np.cumsum(used) - 1
    codes = np.zeros(len(at), np.int64)
    for i in range(length):
        codes = codes * len(listed) + place[words[at + i]]
    codes = np.sort(codes * scans + starts)
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    counts = np.diff(first, append=len(codes))
    codes, since = np.divmod(codes[first], scans)
    found = []
    for _ in range(length):
        codes, last = np.divmod(codes, len(listed))
        found.append(listed[last])
    return found[::-1], counts, since


def active_phrases(
    words: np.ndarray, hashes: np.ndarray, lang_hash: int, reached: np.ndarray, scan: int, cycle: int, longest: int,
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Count the phrases that are active in this scan.

    Yields the words of the distinct ones of each length, their counts and first scans.
    """
    bits = len(reached).bit_length() - 1
    word_hashes = hashes[words]
    whole = words != _GAP
    prints = _mix(np.full(len(words), lang_hash, np.uint64), word_hashes)
    for length in range(1, longest + 1):
        if length == 1:
            at = np.flatnonzero(whole) if scan < cycle else np.zeros(0, np.int64)
            since = starts = np.zeros(len(words), np.uint8)
        else:
            # A part that shares its slot may seem frequent before it was counted.
            ready = np.where(whole, np.maximum(reached[_slot(prints, bits)], since), _NEVER).astype(np.uint8)
            since = starts = np.maximum(ready[:-1], ready[1:])  # the scan after which both parts are frequent
            prints, whole = _mix(prints[:-1], word_hashes[length - 1 :]), starts != _NEVER
            at = np.flatnonzero(whole & (scan - starts.astype(np.int16) <= cycle))
            starts = starts + np.uint8(1)
        if len(at):
            yield distinct_phrases(words, at, length, starts[at], len(hashes))
        if len(words) <= length:
            return


def count_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30, longest: int = 4,
    cycle: int = 2, table_bits: int = 24,
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases that occur ``min_count`` times in their language.

    Returns ``(phrases, totals)``: ``lang, phrase, length, f`` for phrases of
    up to ``longest`` words, joined by single spaces, and ``lang, n`` with the
    number of all words.  ``cycle`` is the number of shards.
    """
    import xxhash

    spark = docs.sparkSession
    shards = stage_parts(
        docs.select(
            F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"),
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(cycle)).cast("int").alias("shard"),
        ).where("text is not null"),
        "phrase-texts", "shard",
    )
    reached = np.full(1 << table_bits, _NEVER, np.uint8)

    def scanner(scan: int, table):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = Words()
            waiting, size = defaultdict(list), 0

            def flush() -> Iterator[pa.RecordBatch]:
                names = pa.array(list(words), pa.binary())
                hashes = np.array(words.hashes, np.uint64)
                for lang, parts in waiting.items():
                    text = np.concatenate(parts)
                    for phrase, counts, starts in active_phrases(
                        text, hashes, xxhash.xxh64_intdigest(lang.encode()), table.value, scan, cycle, longest
                    ):
                        for at in range(0, len(counts), 100_000):
                            some = slice(at, at + 100_000)
                            spelled = [names.take(pa.array(word[some])) for word in phrase]
                            phrases = pc.binary_join_element_wise(*spelled, b" ") if len(spelled) > 1 else spelled[0]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([lang] * len(phrases)), phrases.cast(pa.string()),
                                 pa.array(starts[some].astype("int32")), pa.array(counts[some].astype("int64"))],
                                names=["lang", "phrase", "start", "f"],
                            )

            for batch in batches:
                for lang, text in zip(batch.column(0), batch.column(1)):
                    parts = words.read(text.as_py())
                    waiting[lang.as_py()] += parts
                    size += sum(map(len, parts))
                    if size >= _FLUSH_WORDS:
                        yield from flush()
                        waiting, size = defaultdict(list), 0
                        if len(words) > _FLUSH_WORDS // 8:
                            words = Words()
            yield from flush()

        return count

    @F.pandas_udf("int")
    def slot_of(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        listed = [phrase.encode().split(b" ") for phrase in phrases]
        sizes = np.array([len(words) for words in listed])
        mixed = np.array([xxhash.xxh64_intdigest(lang.encode()) for lang in langs], np.uint64)
        for i in range(sizes.max(initial=0)):
            longer = sizes > i
            words = [xxhash.xxh64_intdigest(words[i]) for words in listed if len(words) > i]
            mixed[longer] = _mix(mixed[longer], np.array(words, np.uint64))
        return pd.Series(_slot(mixed, table_bits), dtype="int32")

    frequent, scan, news, open_counts, totals = [], 0, -1, None, None
    while scan <= news + cycle:
        table = spark.sparkContext.broadcast(reached)
        found = shards.where(F.col("shard") == scan % cycle).select("lang", "text").mapInArrow(
            scanner(scan, table), "lang string, phrase string, start int, f long"
        ).withColumn("known", F.lit(False))
        if open_counts is not None:
            found = found.unionByName(open_counts.withColumn("known", F.col("f") >= min_count))
        counted = stage(
            found.groupBy("lang", "phrase", "start").agg(F.sum("f").alias("f"), F.max("known").alias("known")),
            "phrase-counts",
        )
        # At most one number per slot of the table reaches the driver.
        fresh = counted.where((F.col("f") >= min_count) & ~F.col("known")).where(_words_in("phrase") < longest)
        slots = fresh.select(slot_of("lang", "phrase").alias("slot")).distinct().toPandas()["slot"].to_numpy()
        if len(slots):
            reached[slots] = np.minimum(reached[slots], scan)
            news = scan
        table.unpersist()
        columns = counted.select("lang", "phrase", "start", "f")
        frequent.append(columns.where((F.col("start") == scan + 1 - cycle) & (F.col("f") >= min_count)))
        if scan == cycle - 1:
            totals = columns.where("start = 0").groupBy("lang").agg(F.sum("f").alias("n"))
        open_counts = columns.where(F.col("start") > scan + 1 - cycle)
        scan += 1
    phrases = frequent[0]
    for part in frequent[1:]:
        phrases = phrases.unionByName(part)
    return phrases.select("lang", "phrase", _words_in("phrase").alias("length"), "f"), totals


def _words_in(phrase: str):
    return F.length(phrase) - F.length(F.replace(F.col(phrase), F.lit(" "), F.lit(""))) + 1


def mine_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30, longest: int = 4,
    absorbed_percent: int = 80, top: int = 2000, **counting,
) -> DataFrame:
    """Return each language's ``top`` collocations, strongest first.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs; A-Z count as lower case.  Candidates are the
    phrases of 2 to ``longest`` words that occur ``min_count`` times.  A cut
    into two parts that occur ``l`` and ``r`` times scores 2,000,000 * a / (l +
    r), rounded down, where ``a`` is the count of the phrase; its weakest cut
    counts, the earliest of equal ones.  A candidate is left out when a longer
    one that contains it occurs at least ``absorbed_percent`` as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of
    words of the language.  Null languages are ``und``, null texts are empty,
    and repeated rows count each time.
    """
    phrases, totals = count_phrases(docs, text_col, lang_col, min_count, longest, **counting)
    phrases = stage(phrases, "frequent-phrases")
    longer = phrases.where("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"))
    words = F.split("phrase", " ")
    cuts = longer.select(
        "lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"), "length"
    ).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("length") - F.col("k")), " ").alias("tail"),
    )
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    # Whole decimals: the products may pass 64 bits.
    score = F.expr("(2000000BD * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select(
        "lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut")
    ).groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    inner = longer.where("length > 2").select(
        "lang", F.col("a").alias("f"), words.alias("words"), "length",
        F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"),
    ).select(
        "lang", "f", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at")
    ).select("lang", "f", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    share = F.expr(f"100BD * cast(around as decimal(19, 0)) >= {int(absorbed_percent)}BD * cast(a as decimal(19, 0))")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(share, F.lit(False)))
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # The best of each strand first, so that no task ranks a whole language.
    strands = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(strands)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= top
    )
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        F.col("cut.score").alias("score"),
    )
