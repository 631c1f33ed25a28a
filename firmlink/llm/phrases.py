"""Phrase collocation mining: word sequences that occur together unusually often.

Counting works as an external sort. Every position of a text starts a window of up
to four words. Equal windows are counted, and the counts are dealt to tasks by ranges
of their text and sorted. In that prefix order all windows with a common beginning
are neighbours, so one pass adds up the counts of sequences of every length. Merge
joins, in the order of prefixes and of suffixes, then read the counts of a phrase's
left and right parts and of its extensions beside its own.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlink.llm.tokens import split_words
from firmlink.session import run_folder

LONGEST = 4
UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 8 << 20
# Windows written out and handed to Spark at once; the rest of a block is held as numbers.
WINDOWS_AT_ONCE = 1 << 17
# Windows are sorted in ranges of about so many rows, whose limits come from a draw of the texts.
RANGE_ROWS = 1_000_000
DRAWN_TEXTS, DRAWN_EVERY, MOST_DRAWN = 0.01, 500, 100_000
# Inside tasks a zero byte stands between words, so that a word comes before its
# extensions; a zero byte of the text is a vertical tab, which no word contains.
JOINT, ZERO = "\x00", "\x0b"
COUNTS = "lang string, phrase string, n long"


def _windows(text: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The distinct windows of the texts in text order, and how often each occurs, some at a time."""
    words, text_of, breaks = split_words(text, b" \t", b".,;:!?\n\x0b\x0c\r", {0: ord(ZERO)})
    if not len(words):
        return
    coded = words.dictionary_encode()
    del words
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    # Rank 0 stands for no word, as behind the end of a piece.
    rank[order] = np.arange(1, len(order) + 1)
    size, base = len(coded), len(order) + 1
    ranked = coded.dictionary.take(pa.array(order))
    ranks = np.append(rank[coded.indices.to_numpy(zero_copy_only=False)], [0, 0, 0])
    piece = np.append(text_of + breaks, [-1, -1, -1])
    del coded, text_of, breaks
    pairs = ranks[:-1] * base + np.where(piece[1:] == piece[:-1], ranks[1:], 0)
    del ranks
    pairs, pair = np.unique(pairs, return_inverse=True)
    windows = pair[:size] * len(pairs) + np.where(piece[2 : size + 2] == piece[:size], pair[2 : size + 2], 0)
    del piece, pair
    found, counts = np.unique(windows, return_counts=True)
    del windows
    for start in range(0, len(found), WINDOWS_AT_ONCE):
        halves = np.divmod(found[start : start + WINDOWS_AT_ONCE], len(pairs))
        parts = [r for half in halves for r in np.divmod(pairs[half], base)]
        texts = [ranked.take(pa.array(r - 1, mask=r == 0)) for r in parts]
        joined = pc.binary_join_element_wise(*texts, pa.scalar(JOINT.encode(), pa.large_binary()), null_handling="skip")
        yield joined, counts[start : start + WINDOWS_AT_ONCE]


def count_windows(docs: DataFrame, ranges: dict[str, list[str]] | None = None) -> DataFrame:
    """(lang, phrase, n, range): windows of up to four words, counted per block of texts.

    ``ranges`` lists the first phrase of each range, per language; ranges are numbered in order.
    """
    ranges = ranges or {}
    names = sorted(ranges)
    first = dict(zip(names, np.cumsum([0] + [len(ranges[v]) + 1 for v in names]).tolist()))
    coded_edges = {name: [edge.encode() for edge in ranges[name]] for name in names}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * BLOCK_BYTES // max(1, batch.column("text").nbytes))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                for lang in part.column("lang").unique():
                    name = lang.as_py()
                    edges = coded_edges.get(name, [])
                    for texts, counts in _windows(part.column("text").filter(pc.equal(part.column("lang"), lang))):
                        # A window's range is the number of edges up to it.
                        before, upto = (bisect.bisect_right(edges, texts[i].as_py()) for i in (0, len(texts) - 1))
                        place = np.zeros(len(texts), np.int32)
                        np.add.at(place, [bisect.bisect_left(texts, edge, key=lambda s: s.as_py()) for edge in edges[before:upto]], 1)
                        place = np.cumsum(place) + before + first.get(name, 0)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(texts)), texts.cast(pa.string()), pa.array(counts, pa.int64()), pa.array(place, pa.int32())],
                            names=["lang", "phrase", "n", "range"],
                        )

    return docs.select("lang", "text").mapInArrow(run, f"{COUNTS}, range int")


def _range_edges(docs: DataFrame) -> dict[str, list[str]]:
    """Phrases that split the windows into ranges of about ``RANGE_ROWS``, from a small draw of texts.

    The draw decides only how evenly tasks are filled.
    """
    luck = F.xxhash64("lang", "phrase")
    drawn = count_windows(docs.sample(DRAWN_TEXTS, seed=1)).select("lang", "phrase").where(F.pmod(luck, F.lit(DRAWN_EVERY)) == 0)
    kept = drawn.orderBy(luck).limit(MOST_DRAWN).collect()
    step = max(1, round(RANGE_ROWS * DRAWN_TEXTS / DRAWN_EVERY))
    edges: dict[str, list[str]] = {}
    for lang, phrase in sorted(kept)[step::step]:
        edges.setdefault(lang, []).append(phrase)
    return edges


def _prefix_counts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of all beginnings of sorted windows.

    A beginning at the edge of a batch may go on in the next one, so it is returned
    however small its count is.
    """
    for batch in batches:
        if not len(batch):
            continue
        lang, phrase, n = batch.columns
        words = pc.split_pattern(phrase, JOINT)
        length = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        start = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        single = words.flatten()
        coded = single.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        new = np.ones(len(batch), bool)
        codes = lang.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        new[1:] = codes[1:] != codes[:-1]
        total = n.to_numpy()
        for k in range(LONGEST + 1):
            has = length >= k
            if k:
                code = np.where(has, coded[np.minimum(start + k - 1, len(coded) - 1)], -1)
                new[1:] |= code[1:] != code[:-1]
            begins = np.flatnonzero(new)
            sums = np.add.reduceat(total, begins)
            keep = sums >= least
            keep[[0, -1]] = True
            keep &= has[begins]
            at = begins[keep]
            parts = [single.take(pa.array(start[at] + i)) for i in range(k)]
            texts = pc.binary_join_element_wise(*parts, JOINT) if k else pa.repeat("", len(at))
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(at)), texts, pa.array(sums[keep])], names=["lang", "phrase", "n"])


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n) of every sequence of up to four words that occurs ``least`` times.

    The empty phrase counts all words of its language.
    """
    edges = _range_edges(docs)
    ranges = 1 + sum(len(e) + 1 for e in edges.values())
    ordered = count_windows(docs, edges).repartitionById(ranges, F.col("range")).sortWithinPartitions("lang", "phrase")
    counted = ordered.drop("range").mapInArrow(lambda batches: _prefix_counts(batches, least), COUNTS)
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _wide(count: str) -> Column:
    """A count as a number that holds its products exactly."""
    return F.col(count).cast("decimal(19,0)")


def collocations(counts: DataFrame, least: int = 30, covered: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of two to four words that occur ``least`` times.

    ``counts`` are rows of ``count_phrases``. A phrase is cut where its two parts, which
    occur ``l`` and ``r`` times, attract each other least; the score is two million times
    ``a`` over ``l + r``, rounded down. A phrase inside a longer one that has at least
    ``covered`` percent of its count is left out.
    """
    rows = counts.where((F.col("phrase") != "") & (F.col("n") >= least)).withColumn("words", F.split("phrase", JOINT))

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), JOINT)

    size = F.size("words")
    phrases = rows.where(size > 1).select("lang", "phrase", F.col("n").alias("a"), "words")
    # The most frequent phrase around another one adds a single word, in front or behind.
    around = phrases.where(size > 2).select("lang", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(around.hint("merge"), ["lang", "phrase"], "left")
    kept = kept.where(F.col("longer").isNull() | (_wide("longer") * 100 < _wide("a") * covered))
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        # Both sides of the join are sorted by the part's text and read in step.
        cuts = cuts.join(rows.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)).hint("merge"), ["lang", side])
    score = F.call_function("div", _wide("a") * F.lit(2_000_000).cast("decimal(7,0)"), _wide("l") + _wide("r"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.cast("long").alias("score"), "cut", "l", "r")).alias("weakest"))
    written = F.replace(F.replace("phrase", F.lit(JOINT), F.lit(" ")), F.lit(ZERO), F.lit("\x00"))
    return weakest.select("lang", written.alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")


def mine_phrases(docs: DataFrame, least: int = 30, covered: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang (null: 'und') and text (null: empty); other columns are ignored. A-Z is
    lower-cased, and phrases end at . , ; : ! ? and line breaks. ``a`` is the phrase's count, ``n`` that
    of all words of its language. Ties go to the more frequent phrase, then to text order.
    Repeated texts count as often as they occur; without texts nothing is returned.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    folder = run_folder(docs.sparkSession, "phrases")
    count_phrases(texts, least).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(counts, least, covered).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(counts.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
