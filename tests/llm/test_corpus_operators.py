"""The corpus operators against brute force and exact round trips on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe, chat_format, decontamination, embedding_links, quality, secret_scan, sharding, simhash, toxicity,
    url_filter,
)
from quarry.llm.components import connected_components

WORDS = "river stone cloud lamp green table walks under seven bright owls near cold wide paper hills".split()
LONG = " ".join(WORDS[i * i % 16] + str(i) for i in range(3000))
DOCS = "doc_id long, text string, source string, lang string, id string, mark int, print string"


def documents(spark, texts):
    """Documents with extra columns whose names clash with working columns."""
    rows = [(i, t, f"s{i % 3}", None if i % 4 == 0 else "en", "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " \n", "one", "a b", LONG, LONG, LONG + " end", "Café <| 日本 ‍ x"]


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 41), (41, 40), (50, 50), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), 40: 40, 41: 40}


def test_shards_are_even_and_gapless_with_one_hot_key(spark):
    rows = spark.range(1001).select(F.when(F.col("id") < 400, 7).otherwise(F.col("id")).alias("key"), F.lit(1).alias("shard_size"))
    got = sharding.assign_shards(rows, "key", 8, virtual_nodes=8).toPandas()
    slots = got.groupby("shard").slot.apply(sorted)
    assert len(got) == 1001 and {len(s) for s in slots} == {125, 126}
    assert all(s == list(range(len(s))) for s in slots)
    assert sharding.assign_shards(rows.limit(0), "key", 8).count() == 0


def test_url_rules_match_brute_force(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow"), ("net", "/x", "block")]
    urls = ["http://a.BAD.com/en/1", "https://www.bad.com/en/2?q", "http://notbad.com/en/", "http://b.net/xy#z",
            "http://b.net/a", "com/en/", None, "", "http://", "http://bad.com"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.read_rules(spark, rules)).collect()}
    none = (None, "allow")
    assert [got[i] for i in range(len(urls))] == [
        ("bad.com/en/", "block"), ("www.bad.com/en/", "allow"), ("com/", "allow"), ("net/x", "block"),
        none, none, none, none, none, none,
    ]


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("id % 10 = 0") if "id" in universe.columns else universe.where("cast(substr(key, 2) as int) % 10 = 0")
    levels = url_filter.build_cascade(listed, universe, 3000)
    inside = universe.where(url_filter.cascade_contains(levels, F.col("key")))
    assert sorted(r.key for r in inside.collect()) == sorted(r.key for r in listed.collect())


def test_contained_items_are_found_in_long_texts(spark):
    item = " ".join(WORDS[:12])
    partly = " ".join(WORDS[:11])  # 7 of the item's 8 shingles
    half = " ".join(WORDS[:8])
    docs = documents(spark, [*ODD_TEXTS, LONG + " " + item.upper().replace(" ", ", "), partly, half])
    items = spark.createDataFrame([(1, item), (2, ""), (3, None), (4, item)], "item_id long, text string")
    found = decontamination.find_contaminated(docs, items).collect()
    n = len(ODD_TEXTS)
    assert {(r.doc_id, r.item_id) for r in found} == {(n, 1), (n, 4), (n + 1, 1), (n + 1, 4)}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == n + 1
    assert decontamination.find_contaminated(docs.limit(0), items).count() == 0
    assert decontamination.find_contaminated(docs, items.limit(0)).count() == 0


def test_items_shorter_than_a_shingle_are_found_inside_longer_texts(spark):
    docs = documents(spark, ["bright owls", " ".join(WORDS), "owls bright " * 5, "owls", None])
    items = spark.createDataFrame([(1, "Bright owls"), (2, "walks under seven bright"), (3, "hills")], "item_id long, text string")
    found = decontamination.find_contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (1, 2), (1, 3), (2, 1)]
    assert {(r.shared, r.shingles) for r in found} == {(1, 1)}


def test_items_without_an_id_or_with_a_shared_one_are_found(spark):
    first, second, third = " ".join(WORDS[:8]), " ".join(WORDS[8:]), " ".join(reversed(WORDS))
    docs = documents(spark, [first + " end", second, third, "lamp"])
    items = spark.createDataFrame([(1, first), (1, second), (1, second.upper()), (None, third)], "item_id long, text string")
    found = decontamination.find_contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(0, 1), (1, 1), (2, 0)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [3]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    vectors = np.vstack([base, base[:20] + 0.05 * rng.normal(size=(20, 16)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = {r.vec_id: r for r in embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(vectors))] == (links.sum(axis=1) - 1).tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (900, 901, 902))


def test_pairs_just_above_the_threshold_link_among_many_pivots(spark):
    rng = np.random.default_rng(4)
    base, turn = rng.normal(size=(2, 10_000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    turn -= (turn * base).sum(axis=1, keepdims=True) * base
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    vectors = np.vstack([base, 0.901 * base + np.sqrt(1 - 0.901**2) * turn])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    linked = embedding_links.link_embeddings(rows).where("n_links > 0").count()
    assert linked >= 0.985 * len(vectors)


def test_chats_survive_control_strings_and_unknown_layouts(spark):
    border = "<|im_end|>\n<|im_start|>assistant <\\|x"  # made up to look like the template's marks
    import json
    records = [
        (1, json.dumps({"messages": [{"role": "user", "content": border}, {"role": "assistant", "content": border}]})),
        (2, json.dumps({"prompt": "p", "completion": "c"})), (3, '{"other": 1}'), (4, None), (5, "not json"),
        (6, json.dumps({"conversations": [{"from": "human", "value": "é"}, {"from": "gpt", "value": ""}]})),
        (7, '{"messages": []}'),
    ]
    out = chat_format.format_chats(spark.createDataFrame(records, "conv_id long, record string"))
    rows = out.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    ).collect()
    got = {r.conv_id: (None if r.turns is None else [tuple(t) for t in r.turns], r.loss) for r in rows}
    assert got[1] == ([("user", border), ("assistant", border)], border)
    assert got[2] == ([("user", "p"), ("assistant", "c")], "c")
    assert got[6] == ([("user", "é"), ("assistant", "")], "")
    assert got[7] == ([], "")
    assert got[3][0] is None and got[4][0] is None and got[5][0] is None


def test_quality_learns_and_keeps_all_without_labels(spark):
    texts = [(" ".join(WORDS) + ". ") * 3 if i % 2 else " | ".join(WORDS) * 2 for i in range(40)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id % 2 for r in kept.collect()} == {1} and kept.count() == 20
    odd = documents(spark, ODD_TEXTS)
    assert quality.keep_good(odd, labels.limit(0)).count() == len(ODD_TEXTS)
    assert quality.keep_good(odd.limit(0), labels).count() == 0


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    steps, lengths = rng.normal(size=(2, 2)), np.array([3, 0, 5, 1])
    scores = rng.normal(size=9)
    odds, _, _ = toxicity.chain_marginals(scores, lengths, steps)
    at = 0
    for n in lengths:
        weight = np.zeros((n, 2))
        for code in range(2**n):
            tags = [code >> i & 1 for i in range(n)]
            total = np.exp(sum(scores[at + i] * t for i, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
            for i, t in enumerate(tags):
                weight[i, t] += total
        assert np.allclose(odds[at : at + n], np.log(weight[:, 1] / weight[:, 0]))
        at += n


def test_toxic_words_are_found_in_unseen_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(WORDS, 40)) for _ in range(120)]
    toxic = np.arange(120) % 3 == 0
    texts = [t.replace("lamp", "grumbleton").replace("owls", "snarkish") if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.train_chain(texts, toxic.astype(int))
    docs = documents(spark, [*ODD_TEXTS, "River stone grumbleton cloud snarkish table", "river stone cloud table"])
    got = {r.doc_id: r.toxicity for r in toxicity.tag_toxicity(docs, model).collect()}
    n = len(ODD_TEXTS)
    assert got[n].score > 0.5 and (got[n].spans[0].start, got[n].spans[0].end) == (12, 22)
    assert all(got[i].score < 0.5 and not got[i].spans for i in got if i != n)


def test_secrets_are_judged_by_their_owners(spark):
    shared, own = "a1" * 16, "b2" * 16  # made-up credentials
    texts = [f'é token = "{shared}" x' for _ in range(3)] + [f"Secret: {own}", "token=abc", None, ""]
    docs = documents(spark, texts)
    got = {r.doc_id: r.findings for r in secret_scan.scan_secrets(docs, shared_owners=3).collect()}
    assert [(f.kind, f.start, f.end, f.shared) for f in got[0]] == [(0, 2, 43, True), (2, 11, 43, True)]
    assert [f.shared for f in got[3]] == [False, False] and not got[4] and not got[5] and not got[6]
    masked = secret_scan.mask_live_secrets(docs, shared_owners=3)
    text = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns
    assert text[0] == texts[0] and text[3] == "Secret: " + "*" * 32 and text[5] is None


def test_tokens_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, ODD_TEXTS)
    encoded = byte_bpe.encode_texts(docs, "text", path)
    rows = byte_bpe.decode_ids(encoded, "token_ids", path).collect()
    assert encoded.columns == [*docs.columns, "token_ids"]
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows) and len(rows) == len(ODD_TEXTS)


@pytest.mark.parametrize("leaf_size", [16, 4096])
def test_close_fingerprints_match_brute_force(spark, leaf_size):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 150, dtype=np.uint64)
    near = base[:60] ^ (np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64)) ^ np.uint64(3)
    prints = np.unique(np.concatenate((base, near)))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    links = simhash.close_fingerprints(table, 3, leaf_size=leaf_size)
    got = {r.node: r.component for r in connected_components(links).collect()}
    close = np.bitwise_count(prints[:, None] ^ prints) <= 3
    signed = prints.view(np.int64)
    for i in range(len(prints)):
        partners = signed[close[i]]
        assert len({got.get(int(p), int(p)) for p in partners}) == 1


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD_TEXTS)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 8]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_one_row_stays_when_ids_repeat_or_are_missing(spark):
    other = " ".join(WORDS)
    rows = [(7, LONG), (7, LONG), (9, LONG), (None, LONG), (None, other), (None, other)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, other), (7, LONG)]


def test_encoding_runs_one_python_step_at_a_time(spark, sf_dir):
    import corpus_pipeline

    encoded = corpus_pipeline.encode_documents(spark, documents(spark, ODD_TEXTS), sf_dir)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    rows = encoded.collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)
