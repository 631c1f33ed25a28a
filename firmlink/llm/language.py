"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over the word's lattice gives at once for all languages; that of a
text is the product over its words. Piece probabilities are learned from word
counts by expectation maximisation over the same lattices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.llm.pieces import PieceTransducer, load_pieces
from firmlink.llm.text import WORD, lower_in_place
from firmlink.session import run_folder

UNKNOWN = "und"
WORDS_AT_ONCE = 200_000
LEARNED_AT_ONCE = 5_000
# Longer runs of letters, as in scripts without spaces, are learned from in parts.
LONGEST_WORD = 100
# A task remembers the probabilities of about so many words.
WORDS_KEPT = 300_000


@dataclass(frozen=True)
class Learning:
    """words: about how many most used words are learned from per language. rounds: of expectation
    maximisation. prior: pseudo-count spread over all pieces."""

    words: int = 30000
    rounds: int = 3
    prior: float = 100.0


@dataclass(frozen=True)
class Languages:
    """chances: log probability of each piece (rows) in each language."""

    names: list[str]
    chances: np.ndarray


def _unit(word: str) -> bytes:
    return b" " + word.encode()


def _pass(lattice, chances: np.ndarray) -> np.ndarray:
    """Log probability of reaching each position from its bottleneck, per language."""
    reached = np.full((lattice.size, chances.shape[1]), -np.inf)
    for step, arcs in enumerate(lattice.forward()):
        at, to = lattice.at[arcs], lattice.to[arcs]
        come = chances[lattice.piece[arcs]] + (reached[at] if step else 0.0)
        reached[to] = np.logaddexp(reached[to], come)
    return reached


def word_chances(words: list[str], pieces: PieceTransducer, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations."""
    if not words:
        return np.zeros((0, chances.shape[1]))
    lattice, begins = pieces.compose([_unit(w) for w in words])
    ends = _pass(lattice, chances)[lattice.stops]
    return np.add.reduceat(ends, np.searchsorted(lattice.starts, begins), axis=0)


def _expected_pieces(words: list[str], counts: np.ndarray, pieces: PieceTransducer, chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in one language's counted words."""
    lattice, begins = pieces.compose([_unit(w) for w in words])
    ahead = _pass(lattice, chances[:, None])[:, 0]
    start_of = np.searchsorted(lattice.starts, lattice.at, side="right") - 1
    total = ahead[lattice.stops[start_of]]
    behind = np.full(lattice.size, -np.inf)
    behind[lattice.stops] = 0.0
    used = np.zeros(len(chances))
    counted = counts[np.searchsorted(begins, lattice.at, side="right") - 1]
    for step, arcs in reversed(list(enumerate(lattice.forward()))):
        at, to, piece = lattice.at[arcs], lattice.to[arcs], lattice.piece[arcs]
        onward = chances[piece] + behind[to]
        share = np.exp(onward + (ahead[at] if step else 0.0) - total[arcs])
        used += np.bincount(piece, counted[arcs] * share, len(used))
        if step:
            np.logaddexp.at(behind, at, onward)
    return used


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, uses) over all ``docs`` (text, lang), summed in each task before they are shuffled."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}

        def frame() -> pd.DataFrame:
            return pd.DataFrame([(v, w, n) for v, c in counts.items() for w, n in c.items()], columns=["lang", "word", "uses"])

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words = WORD.findall(lower_in_place(text))
                count = counts.setdefault(lang, Counter())
                count.update(words)
                for word in [w for w in set(words) if len(w) > LONGEST_WORD]:
                    uses = count.pop(word)
                    for at in range(0, len(word), LONGEST_WORD):
                        count[word[at : at + LONGEST_WORD]] += uses
                if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                    yield frame()
                    counts = {}
        yield frame()

    counted = docs.select("text", "lang").where("text is not null and lang is not null")
    counted = counted.mapInPandas(run, "lang string, word string, uses long")
    return counted.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))


def frequent_words(counted: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` most used words per language.

    The least count that still fits is read from a table of counts, which is
    small; words with exactly that count are drawn by a hash.
    """
    levels = counted.groupBy("lang", "uses").agg(F.count("*").alias("words"))
    above = F.sum("words").over(Window.partitionBy("lang").orderBy(F.desc("uses"))) - F.col("words")
    last = levels.withColumn("above", above).where(F.col("above") < limit)
    last = last.groupBy("lang").agg(F.min(F.struct("uses", "words", "above")).alias("last"))
    luck = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) / (1 << 30)
    fits = (F.col("uses") > F.col("last.uses")) | ((F.col("uses") == F.col("last.uses")) & (luck * F.col("last.words") < limit - F.col("last.above")))
    # One row per language, as many as the columns of the model.
    return counted.join(F.broadcast(last), "lang").where(fits).select("lang", "word", "uses")


def learn_languages(docs: DataFrame, learning: Learning = Learning(), tokenizer_folder: str | None = None) -> Languages:
    """Learn from the texts of ``docs`` (text, lang); rows with a null are left out."""
    folder = run_folder(docs.sparkSession, "words")
    count_words(docs).write.parquet(folder)
    rows = frequent_words(docs.sparkSession.read.parquet(folder), learning.words).toPandas()
    names = sorted(rows["lang"].unique())
    if not names:
        return Languages([], np.zeros((0, 0)))
    pieces = load_pieces(tokenizer_folder)
    columns = []
    for name in names:
        own = rows[rows["lang"] == name].sort_values(["uses", "word"])
        words, counts = own["word"].to_list(), own["uses"].to_numpy(dtype=float)
        even = np.full(len(pieces.cost), 1 / len(pieces.cost))
        chances = -pieces.cost
        for _ in range(learning.rounds):
            used = learning.prior * even
            for at in range(0, len(words), LEARNED_AT_ONCE):
                part = slice(at, at + LEARNED_AT_ONCE)
                used = used + _expected_pieces(words[part], counts[part], pieces, chances)
            chances = np.log(used / used.sum())
        columns.append(chances)
    return Languages(names, np.stack(columns, axis=1))


class WordTable:
    """Log probabilities of words in each language, computed when first asked for."""

    def __init__(self, languages: Languages, pieces: PieceTransducer) -> None:
        self.languages, self.pieces = languages, pieces
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.chances = np.zeros((0, len(self.languages.names)))

    def learn(self, words: set[str]) -> None:
        """Make sure that ``words`` are in the table; when it is full, others are forgotten."""
        if len(self.place) > WORDS_KEPT:
            self._clear()
        new = [w for w in words if w not in self.place]
        parts = [word_chances(new[i : i + 50_000], self.pieces, self.languages.chances) for i in range(0, len(new), 50_000)]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.chances = np.concatenate([self.chances, *parts])


def identify(texts: list[str | None], table: WordTable) -> list[tuple[str, float]]:
    """Per text the likeliest language and its probability; (und, 0) without any letter."""
    names = table.languages.names
    if not names:
        return [(UNKNOWN, 0.0)] * len(texts)
    found = [WORD.findall(lower_in_place(t or "")) for t in texts]
    table.learn({w for f in found for w in f})
    out = []
    for text in found:
        if not any(any(map(str.isalpha, w)) for w in text):
            out.append((UNKNOWN, 0.0))
            continue
        total = table.chances[np.fromiter(map(table.place.__getitem__, text), np.int64, len(text))].sum(axis=0)
        share = np.exp(total - total.max())
        out.append((names[int(total.argmax())], float(share.max() / share.sum())))
    return out


def identify_documents(
    docs: DataFrame, languages: Languages, id_column: str = "doc_id", text_column: str = "text", tokenizer_folder: str | None = None
) -> DataFrame:
    """(id, lang_pred, score) per document.

    score is the language's probability among the learned ones. A text that is
    null or has no letter is 'und' with score 0, as is every text when nothing
    was learned. Of equally likely languages the first by name is taken. Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(languages, load_pieces(tokenizer_folder))
        for batch in batches:
            rows = max(1, len(batch) * (4 << 20) // max(1, batch.column("text").nbytes))
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                found = identify(part.column("text").to_pylist(), table)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    names=["id", "lang_pred", "score"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
