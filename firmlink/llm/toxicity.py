"""Toxic spans by a linear-chain conditional random field.

Training starts from documents labelled toxic or clean. Words and word
beginnings that occur far more often in toxic documents give the token labels:
in a toxic document, words that carry one are labelled toxic, all others clean.
A chain with two labels over each sentence is then trained on labelled
passages. Its forward-backward marginals say how likely each word is part of a
toxic span; their totals in a document, weighed by a logistic function, give the
document's score, and the words above one half are its offending offsets.

Every step that reads documents runs in Spark tasks; what reaches the driver is
bounded by ``Training``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.learning import draw_labelled, fit_logistic
from firmlink.llm.text import lower_in_place

TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]+")
PREFIXES = range(4, 9)
WORDS_AT_ONCE = 500_000
SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Training:
    """documents: labelled documents used per label, the rest is not read.
    min_share: share of the different toxic texts that a telling feature must occur in.
    min_lift: how much oftener it occurs in toxic than in clean ones.
    features: most telling features kept. window: words of a training passage.
    passages: different passages that the chain is fitted to, drawn by a hash."""

    documents: int = 5000
    min_share: float = 0.01
    min_lift: float = 12.0
    features: int = 20000
    window: int = 40
    passages: int = 500_000
    steps: int = 80


@dataclass(frozen=True)
class Tagger:
    """weights: evidence of a feature. moves: log potentials from label to
    label. total: weights of a document's summary (see ``summarise``)."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    total: np.ndarray


def features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIXES if n <= len(word))]


class Evidence(dict):
    """Log odds of a word being toxic by itself; NaN for a sentence end."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        super().__init__()
        self._weights, self._bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) > WORDS_AT_ONCE:
            self.clear()
        known = self._weights
        value = float("nan") if not word[0].isalpha() else self._bias + sum(known.get(f, 0.0) for f in features(word))
        self[word] = value
        return value


def chain_ratios(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every word, as ratios of label 1 to label 0.

    ``evidence`` holds the words of all chains end to end, ``lengths`` the words
    of each chain. All chains advance together.
    """
    own, go = np.exp(np.clip(evidence, -30, 30)), np.exp(moves)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    falling = -lengths[order]
    forward, backward = own.copy(), np.ones_like(own)
    longest = int(lengths.max(initial=0))
    active = [int(np.searchsorted(falling, -t)) for t in range(longest + 1)]
    for t in range(1, longest):
        at = starts[: active[t]] + t
        before = forward[at - 1]
        forward[at] = own[at] * (go[0, 1] + go[1, 1] * before) / (go[0, 0] + go[1, 0] * before)
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        after = own[at] * backward[at]
        backward[at - 1] = (go[1, 0] + go[1, 1] * after) / (go[0, 0] + go[0, 1] * after)
    return forward, backward


def marginals(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    forward, backward = chain_ratios(evidence, lengths, moves)
    return 1 - 1 / (1 + forward * backward)


def _chains(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all documents end to end, and the length of each sentence."""
    flat = np.concatenate(values)
    end = np.isnan(flat)
    sentence = np.cumsum(end) + np.repeat(np.arange(len(values)), [len(v) for v in values])
    return flat[~end], np.unique(sentence[~end], return_counts=True)[1]


def summarise(likely: np.ndarray) -> tuple[float, float, float]:
    """What the marginals of a document say together: that any word is toxic,
    how many are expected to be, and how many in a hundred."""
    none = float(np.log1p(-np.minimum(likely, 1 - 1e-12)).sum())
    expected = float(likely.sum())
    return float(np.log(max(-np.expm1(none), 1e-9)) - max(none, -30.0)), float(np.log1p(expected)), float(np.log1p(100 * expected / max(len(likely), 1)))


def tag_texts(texts: Iterable[str | None], tagger: Tagger) -> Iterator[tuple[tuple[float, float, float], list[dict[str, int]]]]:
    """Per text its summary and the offsets (code points) of its toxic words."""
    evidence = Evidence(tagger.weights, tagger.bias)

    def flush(held: list[str], values: list[np.ndarray]):
        likely = marginals(*_chains(values), tagger.moves)
        words = np.cumsum([int((~np.isnan(v)).sum()) for v in values])
        for text, value, part in zip(held, values, np.split(likely, words[:-1])):
            spans = []
            if (part > 0.5).any():
                marked = np.zeros(len(value), dtype=bool)
                marked[np.flatnonzero(~np.isnan(value))[part > 0.5]] = True
                spans = [{"start": m.start(), "end": m.end()} for m, on in zip(TOKEN.finditer(text), marked) if on]
            yield summarise(part), spans

    held, values, size = [], [], 0
    for text in texts:
        held.append(lower_in_place(text or ""))
        tokens = TOKEN.findall(held[-1])
        values.append(np.fromiter(map(evidence.__getitem__, tokens), float, len(tokens)))
        size += len(tokens)
        if size > WORDS_AT_ONCE:
            yield from flush(held, values)
            held, values, size = [], [], 0
    if held:
        yield from flush(held, values)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label per feature, summed within the partition."""
    counts = {0: Counter(), 1: Counter()}

    def frame() -> pd.DataFrame:
        rows = [(f, n * label, n * (1 - label)) for label, c in counts.items() for f, n in c.items()]
        return pd.DataFrame(rows, columns=["feature", "toxic", "clean"])

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            words = {w for w in TOKEN.findall(lower_in_place(text)) if w[0].isalpha()}
            counts[int(label)].update({f for w in words for f in features(w)})
            if len(counts[0]) + len(counts[1]) > WORDS_AT_ONCE:
                yield frame()
                counts = {0: Counter(), 1: Counter()}
    yield frame()


def _passages(telling: dict[str, int], window: int):
    """All words of the documents as passages, with how often each occurs within the batch.

    A word is written as the numbers of its telling features, or as - without
    any. Other words do not matter to the chain, so most passages are alike.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text, label in zip(batch["text"], batch["label"]):
                words = [w for w in TOKEN.findall(lower_in_place(text)) if w[0].isalpha()]
                written = {w: ",".join(str(telling[f]) for f in features(w) if f in telling) or "-" for w in set(words)}
                words = [written[w] for w in words]
                found.update((" ".join(words[at : at + window]), label) for at in range(0, len(words), window))
            yield pd.DataFrame([(*p, n) for p, n in found.items()], columns=["passage", "label", "uses"])

    return run


def _fit_chain(passages: pd.DataFrame, size: int, steps: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights of the ``size`` features, bias and moves of highest penalised likelihood, by Adam."""
    words = [p.split(" ") for p in passages["passage"]]
    lengths = np.array([len(w) for w in words])
    flat = [[] if w == "-" else list(map(int, w.split(","))) for chain in words for w in chain]
    uses = np.repeat(passages["uses"].to_numpy(dtype=float), lengths)
    token = np.repeat(np.arange(len(flat)), [len(f) for f in flat])
    feature = np.array([f for found in flat for f in found], dtype=np.int64)
    toxic = np.repeat(passages["label"].to_numpy() == 1, lengths)
    truth = toxic & (np.bincount(token, minlength=len(flat)) > 0)
    first = np.zeros(len(flat), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    second = np.flatnonzero(~first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[second - 1].astype(int), truth[second].astype(int)), uses[second])
    at = np.concatenate([np.zeros(size), [-4.0], np.zeros(4)])
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, bias, moves = at[:size], at[size], at[size + 1 :].reshape(2, 2)
        evidence = bias + np.bincount(token, weights[feature], len(flat))
        forward, backward = chain_ratios(evidence, lengths, moves)
        error = uses * (truth - (1 - 1 / (1 + forward * backward)))
        own = np.exp(np.clip(evidence[second], -30, 30)) * backward[second]
        pair = np.exp(moves)[:, :, None] * np.array([np.ones(len(second)), forward[second - 1]])[:, None] * np.array([np.ones(len(second)), own])
        slope = np.concatenate([
            np.bincount(feature, error[token], size) - 0.1 * weights,
            [error.sum()],
            (seen - (pair * (uses[second] / pair.sum(axis=(0, 1)))).sum(axis=2) - 0.1 * moves).ravel(),
        ])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at = at + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return at[:size], float(at[size]), at[size + 1 :].reshape(2, 2)


def train_tagger(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> Tagger | None:
    """Learn from ``docs`` (id, text) and ``labels`` (id, label 1 or 0); None without both labels.

    Of each label, at most ``training.documents`` documents are used, drawn by a
    hash of their id. Rows with a null id or label and ids without a document
    are ignored.
    """
    chosen, used, share = draw_labelled(docs, labels, training.documents)
    if len(used) < 2:
        return None

    # Copies of a document would make all of its words telling, and hide the words of others.
    different = chosen.distinct()
    texts = {r.label: r["count"] for r in different.groupBy("label").count().collect()}
    counts = different.mapInPandas(_count_features, "feature string, toxic long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = (F.col("toxic") + 0.5) / (texts[1] + 1) / ((F.col("clean") + 0.5) / (texts[0] + 1))
    support = max(2.0, training.min_share * texts[1])
    best = counts.where((F.col("toxic") >= support) & (lift >= training.min_lift))
    best = best.orderBy(F.desc("toxic"), "feature").limit(training.features)
    telling = {r.feature: i for i, r in enumerate(best.select("feature").collect())}
    passages = different.mapInPandas(_passages(telling, training.window), "passage string, label int, uses long")
    passages = passages.groupBy("passage", "label").agg(F.sum("uses").alias("uses"))
    passages = passages.orderBy(F.xxhash64("passage", "label"), "passage").limit(training.passages)
    passages = passages.toPandas().sort_values(["label", "passage"], ignore_index=True)
    if not len(passages):
        return None
    weights, bias, moves = _fit_chain(passages, len(telling), training.steps)
    tagger = Tagger({f: float(weights[i]) for f, i in telling.items()}, bias, moves, np.zeros(4))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s for s, _ in tag_texts(batch["text"], tagger)]
            yield pd.DataFrame(found, columns=["a", "b", "c"]).assign(label=batch["label"].to_numpy())

    found = chosen.mapInPandas(sums, "a double, b double, c double, label int").toPandas().to_numpy()
    weight = np.array([share[v] for v in found[:, 3]])
    total = fit_logistic(found[:, :3], found[:, 3], weight / weight.mean())
    return Tagger(tagger.weights, bias, moves, total)


def score_summaries(summaries: list[tuple[float, float, float]], tagger: Tagger | None) -> np.ndarray:
    """The probability that a document is toxic, from each summary; 0 without a tagger."""
    if tagger is None or not summaries:
        return np.zeros(len(summaries))
    return 1 / (1 + np.exp(-np.clip(np.array(summaries) @ tagger.total[:-1] + tagger.total[-1], -30, 30)))


def tag_documents(docs: DataFrame, tagger: Tagger | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, spans) per document.

    score is the probability (0 to 1) that the document is toxic; spans are the
    offsets of its toxic words in code points. A null text counts as empty and
    scores as a text without toxic words. Without a tagger every score is 0.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(tag_texts((t.as_py() for t in batch.column("text")), tagger)) if tagger else [((0, 0, 0), [])] * len(batch)
            score = score_summaries([s for s, _ in found], tagger)
            spans = pa.array([s for _, s in found], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), spans], names=["id", "score", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double, spans {SPANS}"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def keep_clean(docs: DataFrame, tagger: Tagger | None, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose score is below ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_summaries([s for s, _ in tag_texts((t.as_py() for t in batch.column(text_column)), tagger)], tagger)
            yield batch.filter(pa.array(scores < least))

    return docs.mapInArrow(run, docs.schema) if tagger else docs
