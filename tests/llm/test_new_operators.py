"""Collocations, graph search and token alignment against brute force on small made-up rows."""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import collocations, graph_search, queries, secret_scan, sharding, token_alignment

WORDS = "the river stone cloud of lamp green in table walks".split()


def collocations_by_hand(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    result = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        inner = {
            p[i : i + size] for p, n in found.items() for size in range(2, len(p))
            for i in range(len(p) - size + 1) if 100 * n >= 80 * f[p[i : i + size]]
        }
        ranked = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("cycle", [1, 2, 3])
def test_collocations_match_brute_force(spark, cycle):
    rng = np.random.default_rng(cycle)
    rows = [(None if i % 9 == 0 else "en" if i % 3 else "de", " ".join(rng.choice(WORDS, 30)) + "\t.A\x0bB  é!")
            for i in range(90)]
    rows += [("en", None), ("en", ""), ("und", "Stone of\tstone OF stone"), ("en", "lamp green in table, " * 400)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, f int")
    got = collocations.mine_collocations(docs, min_count=12, top=15, cycle=cycle, table_bits=12)
    assert sorted(tuple(r) for r in got.collect()) == collocations_by_hand(rows, 12, 15)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_collocation_counts_are_whole_when_phrases_share_slots(spark):
    # Words of common phrases are frequent after the first shard, those of rarer ones only after the second.
    rows = [("en", " ".join(f"{kind}{i}{part}" for part in "abcd")) for kind, count, n in (("x", 60, 40), ("y", 20, 200))
            for i in range(n) for _ in range(count)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.mine_collocations(docs, min_count=15, absorbed_percent=101, table_bits=10)
    assert {r.phrase: r.a for r in got.collect()} == {
        " ".join(text.split()[i : i + size]): 60 if text[0] == "x" else 20
        for _, text in rows for size in (2, 3, 4) for i in range(5 - size)
    }


def test_graph_search_finds_the_largest_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[100:160] = vectors[0]  # more copies than anyone's list has places
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, []), (None, [1.0] * 16)]
    rows = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    got = graph_search.nearest_by_product(rows, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query in range(0, 3000, 20):
        products = (vectors * vectors[query]).sum(axis=1)
        others = np.delete(np.arange(3000), query)
        best = others[np.lexsort((others, -products[others]))][:10]
        mine = got[got.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11))
        assert np.allclose(mine.score, products[mine.vec_id]) and query not in set(mine.vec_id)
        assert list(zip(-mine.score, mine.vec_id)) == sorted(zip(-mine.score, mine.vec_id))
        hits += len(set(best) & set(mine.vec_id))
    assert len(got) == 1500 and hits >= 0.95 * 1500
    few = graph_search.nearest_by_product(rows.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert graph_search.nearest_by_product(rows.limit(0), F.lit(True)).count() == 0


def test_shared_ends_match_sets():
    rng = np.random.default_rng(6)
    for size in (0, 1, 5, 400):
        short = np.unique(rng.integers(0, 1000, size)).tolist()
        long = np.unique(rng.integers(0, 1000, 600)).tolist()
        found = token_alignment.shared_ends(short, long)
        assert [short[i] for i, _ in found] == [long[j] for _, j in found] == sorted({*short} & {*long})


def alignments_by_hand(texts, aligner):
    """Encode whole texts, and link all tokens between two shared ends."""
    rows, held = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = aligner.a.encode_ordinary(whole.decode()) if text else []
        b = aligner.b.encode(text) if text else []
        a_ends = np.cumsum([len(aligner.a_bytes[i]) for i in a]).tolist()
        b_ends = np.cumsum([len(aligner.b_bytes[i]) for i in b]).tolist()
        if not text or b"".join(aligner.b_bytes[i] for i in b) != whole:
            rows.append((0, 0, [], []))
            continue
        cuts = sorted({*a_ends} & {*b_ends})
        groups = [([], []) for _ in cuts]
        for side, (ids, ends) in enumerate(((a, a_ends), (b, b_ends))):
            for i, end in zip(ids, ends):
                groups[bisect_left(cuts, end)][side].append(i)
        links = [(x, y) for left, right in groups for x in left for y in right]
        held.update(set(links))
        rows.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
        for n_a, n_b, groups, links in rows
    ]


def test_alignments_match_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    long = " ".join(f"{w}{i}" for i in range(300) for w in WORDS)
    texts = [None, "", " ", "a", "  lead", "trail  ", "x\n", "x\n y", "Don't <|endoftext|> <s>", "▁ odd ▁x", "日本語 é\t\x00",
             "=" * 5000, long, long, "b　c  d"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    got = token_alignment.align_tokens(docs, *paths).orderBy("doc_id").collect()
    want = alignments_by_hand(texts, token_alignment.PieceAligner(*paths))
    assert [tuple(r)[1:] for r in got] == want
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("key"))
    eight, nine = (sharding.assign_shards(rows, "key", n).select("key", F.col("shard").alias(f"of_{n}")) for n in (8, 9))
    moved = eight.join(nine, "key").where("of_8 <> of_9").count()
    assert moved < 0.2 * 20_000


def test_secret_counts_match_brute_force(spark, tmp_path):
    texts = [f"token: {'a1' * 13} {'b2' * 12}", "AKIA" + "Q" * 16 + ' secret="abcdef"', "nothing", None]  # made-up credentials
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string") \
        .write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in queries.document_secrets(spark, folder).collect()}
    for i, text in enumerate(texts):
        kinds = [f[0] for f in secret_scan.find_candidates(text)]
        assert got[i] == tuple(kinds.count(kind) for kind in range(3))
    assert got[0] == (1, 0, 2) and got[1] == (1, 1, 0)


@pytest.mark.parametrize("size", [50, 2**31 - 1])
def test_distinct_phrases_match_a_counter(size):
    # With the larger numbers four words don't fit into one.
    rng = np.random.default_rng(4)
    words = np.concatenate([rng.integers(1, 6, 3000), np.arange(40, 48)]).astype(np.int32)
    at = np.flatnonzero(rng.random(len(words) - 3) < 0.7)
    starts = (words[at] % 3).astype(np.uint8)
    found, counts, since = collocations.distinct_phrases(words, at, 4, starts, 50)
    want = Counter(tuple(words[i : i + 4].tolist()) for i in at)
    assert dict(zip(zip(*[word.tolist() for word in found]), counts.tolist())) == want
    assert (since == found[0] % 3).all()


def test_encoding_step_limits_its_own_batches(spark, monkeypatch):
    texts = [(1, "A lamp by the river."), (2, ""), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    setting, limits, write = "spark.sql.execution.arrow.maxBytesPerBatch", [], corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline, "stage", lambda rows, name: limits.append(spark.conf.get(setting)) or write(rows, name)
    )
    before = spark.conf.get(setting)
    encoded = corpus_pipeline.encode_documents(spark, docs, "")
    assert limits == [str(4 << 20)] and spark.conf.get(setting) == before
    # The decoder is handed token ids and no texts.
    assert "text#" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in encoded.collect())
