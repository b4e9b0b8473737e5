"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is a token that is either clean or toxic.  Labelled documents teach
the model: a word that turns up in many different contexts of toxic documents,
and next to never in clean ones, labels its occurrences there as toxic; all
words of clean documents are clean.  Counting contexts instead of documents
keeps copied passages from posing as evidence.

Forward-backward gives every token's marginal probability over the whole
text.  The expected number of offending tokens and their density make up the
document's score, so that one chance hit in a long text does not condemn it.  Neighbouring tokens above one half form the offending
spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.quality import fit_logistic

_WORD = re.compile(r"[^\W\d_]+")
_SIZES = [f"<{n}>" for n in range(16)]
_MEMORY = 200_000  # word scores remembered per Python worker


def word_features(word: str) -> tuple[str, ...]:
    """The word itself, and its beginnings and ending together with its length."""
    size = _SIZES[min(len(word), 15)]
    return word, word[:5] + size, word[:7] + size, size + word[-3:]


@dataclass(frozen=True)
class TokenChain:
    """Log-odds of feature weights, and the scores of a tag following another."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray  # steps[a, b]: score of tag b after tag a
    document: np.ndarray  # weights of a document's summed marginals, the intercept last

    def word_score(self, word: str) -> float:
        weight = self.weights.get
        whole, start, longer_start, end = word_features(word)
        return self.bias + weight(whole, 0.0) + weight(start, 0.0) + weight(longer_start, 0.0) + weight(end, 0.0)


def chain_marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many token chains at once.

    ``scores`` holds the toxic-over-clean log-odds of all tokens, chain after
    chain.  Returns each token's marginal log-odds with its forward and
    backward parts.  Chains advance together, so the work is one vector
    operation per position.
    """
    n = int(lengths.sum())
    order = np.argsort(-lengths, kind="stable")
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    forward, backward = np.zeros(n), np.zeros(n)
    (cc, ct), (tc, tt) = steps
    odds = None
    for position, alive in enumerate(running):
        at = first[:alive] + position
        if odds is None:
            odds = scores[at]
        else:
            odds = odds[:alive]
            odds = scores[at] + np.logaddexp(odds + tt, ct) - np.logaddexp(odds + tc, cc)
        forward[at] = odds
    ahead = np.zeros(len(first))
    for position in range(len(running) - 1, -1, -1):
        alive = running[position]
        at = first[:alive] + position
        backward[at] = ahead[:alive]
        after = ahead[:alive] + scores[at]
        ahead[:alive] = np.logaddexp(after + tt, tc) - np.logaddexp(after + ct, cc)
    return forward + backward, forward, backward


def summarize(odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: the expected number of offending tokens and their density, as logs."""
    chance = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
    out = np.zeros((len(lengths), 2))
    out[:] = np.log([1e-3, 1e-6])
    some = np.flatnonzero(lengths > 0)
    if len(some):
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))[some]
        # Tokens more likely clean than toxic do not count, or long clean texts would add them up.
        total = np.add.reduceat(np.where(odds >= 0, chance, 0.0), starts)
        out[some] = np.log(np.stack([total + 1e-3, total / lengths[some] + 1e-6], axis=1))
    return out


def _contexts(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the first occurrence of each (previous, word, next) triple."""
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    starts = starts[lengths > 0]
    before, after = np.roll(ids, 1), np.roll(ids, -1)
    before[starts] = -1
    after[np.roll(starts, -1) - 1] = -1
    return np.unique(np.stack([before, ids, after]), axis=1, return_index=True)[1]


def label_tokens(ids: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, n_words: int) -> np.ndarray:
    """Token labels from document labels: 1 for give-away words of toxic documents."""
    of_toxic = np.repeat(toxic, lengths).astype(bool)
    distinct = _contexts(ids, lengths)
    bad = np.bincount(ids[distinct][of_toxic[distinct]], minlength=n_words).astype(float)
    good = np.bincount(ids[distinct][~of_toxic[distinct]], minlength=n_words).astype(float)
    share = max(bad.sum(), 1) / max(bad.sum() + good.sum(), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = bad + good
        gain = np.where(bad > 0, bad * np.log(bad / (seen * share)), 0)
        gain += np.where(good > 0, good * np.log(good / (seen * (1 - share))), 0)
    telling = (2 * gain > 16) & (bad > 20 * share / (1 - share) * good)
    return (telling[ids] & of_toxic).astype(np.int8)


def train_chain(texts: list[str | None], toxic: np.ndarray, rounds: int = 25, rate: float = 0.5) -> TokenChain:
    """Fit the chain to labelled texts by gradient steps on its conditional likelihood."""
    lines, line_toxic, known, ids, sizes = [], [], {}, [], []
    for text, bad in zip(texts, toxic):
        before = len(ids)
        for line in (text or "").lower().split("\n"):  # the chain is trained line by line
            words = _WORD.findall(line)
            if words:
                lines.append(len(words))
                line_toxic.append(bad)
                ids.extend([known.setdefault(w, len(known)) for w in words])
        sizes.append(len(ids) - before)
    start = np.zeros((2, 2))
    if not lines or not any(line_toxic):
        return TokenChain({}, -5.0, start, np.array([0.0, 0.0, -5.0]))
    ids, lengths = np.array(ids), np.array(lines)
    tags = label_tokens(ids, lengths, np.array(line_toxic), len(known))
    names: dict[str, int] = {}
    of_feature = np.fromiter((names.setdefault(f, len(names)) for word in known for f in word_features(word)), np.int32)
    of_word = np.repeat(np.arange(len(known), dtype=np.int32), 4)
    # Features of single words teach nothing about others, so rare ones are left out.
    often = np.bincount(of_feature, np.bincount(ids, minlength=len(known))[of_word], len(names)) >= 5
    of_word, of_feature = of_word[often[of_feature]], of_feature[often[of_feature]]
    weights, bias, steps = np.zeros(len(names)), -3.0, start
    follows = np.ones(len(ids), dtype=bool)
    follows[np.concatenate(([0], np.cumsum(lengths)[:-1]))] = False
    later = np.flatnonzero(follows)
    seen_steps = np.bincount(2 * tags[later - 1] + tags[later], minlength=4).reshape(2, 2)
    square, bias_square, step_square = np.full(len(names), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(rounds):
        scores = bias + np.bincount(of_word, weights[of_feature], len(known))[ids]
        odds, forward, backward = chain_marginals(scores, lengths, steps)
        chance = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
        # Expected tag pairs from the forward part before and the backward part after.
        a = np.stack([np.zeros(len(later)), forward[later - 1]])
        b = np.stack([np.zeros(len(later)), scores[later] + backward[later]])
        joint = a[:, None] + b[None] + steps[:, :, None]
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        rest = np.bincount(ids, tags - chance, len(known))
        slope = np.bincount(of_feature, rest[of_word], len(names)) - 0.02 * weights
        square += slope**2
        weights += rate * slope / np.sqrt(square)
        bias_square += rest.sum() ** 2
        bias += rate * rest.sum() / np.sqrt(bias_square)
        turn = seen_steps - expected - 0.1 * steps
        step_square = step_square + turn**2
        steps = steps + rate * turn / np.sqrt(step_square)
    kept = {name: float(weights[i]) for name, i in names.items() if often[i] and abs(weights[i]) > 1e-3}
    scores = bias + np.bincount(of_word, weights[of_feature], len(known))[ids]
    sizes = np.array(sizes)
    whole = summarize(chain_marginals(scores, sizes, steps)[0], sizes)
    return TokenChain(kept, float(bias), steps, fit_logistic(whole, np.asarray(toxic, dtype=float)))


def _spans(text: str, odds: np.ndarray) -> list[tuple[int, int]]:
    """Code point offsets of runs of tokens that are toxic rather than clean."""
    spans, last = [], None
    for number, word in enumerate(_WORD.finditer(text)):
        if odds[number] >= 0:
            if last == number - 1:
                spans[-1] = (spans[-1][0], word.end())
            else:
                spans.append(word.span())
            last = number
    return spans


def tag_toxicity(docs: DataFrame, model: TokenChain, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``: a struct of ``score`` (0 to 1) and ``spans`` (start, end offsets).

    Whole texts are tagged.  Texts without words, null ones included, score
    as free of toxic tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chain, known = shared.value, {}
        for texts in batches:
            texts = [t or "" for t in texts]
            if len(known) > _MEMORY:
                known.clear()
            scores, lengths = [], []
            for text in texts:
                words = _WORD.findall(text.lower())
                for word in set(words).difference(known):
                    known[word] = chain.word_score(word)
                scores.append(np.fromiter(map(known.__getitem__, words), dtype=float, count=len(words)))
                lengths.append(len(words))
            lengths = np.array(lengths, dtype=np.int64)
            odds, _, _ = chain_marginals(np.concatenate(scores), lengths, chain.steps)
            whole = summarize(odds, lengths) @ chain.document[:-1] + chain.document[-1]
            spans = [
                _spans(text, own) if len(own) and own.max() >= 0 else []
                for text, own in zip(texts, np.split(odds, np.cumsum(lengths)[:-1]))
            ]
            yield pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(whole, -500, 500))), "spans": spans})

    return docs.withColumn(into, tag(F.col(text_col)))


def train_on_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", max_toxic: int = 1_500, max_clean: int = 3_000,
) -> TokenChain:
    """Train on at most ``max_toxic`` toxic and ``max_clean`` clean labelled documents."""
    graded = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    picked = []
    for value, most in ((1, max_toxic), (0, max_clean)):
        picked.append(graded.where(F.col("toxic") == value).orderBy(F.xxhash64("id")).limit(most))
    # At most max_toxic + max_clean ids, so this side is always small.
    wanted = F.broadcast(picked[0].unionByName(picked[1]))
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(wanted, "id").dropDuplicates(["text"]).select("text", "toxic").orderBy(F.xxhash64("text")).toPandas()
    )
    return train_chain(rows["text"].tolist(), rows["toxic"].to_numpy())
