"""Exact search for similar bigram sets, by counting shared bigrams bit by bit.

A block of company sets is held as one row of bits per bigram, a bit telling
whether a bunch of eight similar sets has it at all. Adding the rows of a client
set's bigrams, column by column, gives the most that any set of a bunch can share
with it, for 512 sets to a machine word. Only the sets of bunches that may share
enough are compared one by one.

Both sides are dealt into groups, and every pair of groups is one task. A task holds
a bounded number of company sets and reads client sets as a stream. The number of
tasks follows the cluster, and the groups are chosen so that few copies of sets are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = b"abcdefghijklmnopqrstuvwxyz0123456789"
BIGRAMS = len(LETTERS) ** 2
# Sets of one block (its rows of bits stay in a processor's cache) and of one task.
BLOCK_SETS = 1 << 19
TASK_SETS = 1 << 21
# Company sets to a machine word of bunches, client sets compared at once, and bunches looked into at once.
WORD_SETS = 64 * 8
CLIENTS_AT_ONCE = 16
BUNCHES_AT_ONCE = 1 << 13
# Client and company sets below which another task costs more than it saves, and rows sent at once.
LEAST_CLIENTS = 2000
LEAST_COMPANIES = 50_000
ROWS_AT_ONCE = 100_000


def bigram_numbers(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bigrams of all sets, each as a number, and how many each set has."""
    place = np.zeros(256, np.int64)
    place[list(LETTERS)] = np.arange(len(LETTERS))
    letters = place[np.frombuffer("".join(keys).encode(), np.uint8)]
    return letters[::2] * len(LETTERS) + letters[1::2], np.fromiter(map(len, keys), np.int64, len(keys)) // 2


class SetBlock:
    """Sets ordered by size and then by their commonest bigrams, as rows of bits per bigram.

    Eight neighbours, one byte of a row, are a bunch. ``bunches`` tells which bigrams occur in a bunch
    at all. Neighbours are alike, so most bunches are ruled out without a look at their sets.
    Each size begins a new machine word of bunches.
    """

    def __init__(self, keys: list[str]) -> None:
        grams, sizes = bigram_numbers(keys)
        words = -(-np.bincount(sizes) // WORD_SETS)
        self.first = np.concatenate([[0], np.cumsum(words)])  # word at which each size begins
        weight = np.empty(BIGRAMS)
        weight[np.argsort(-np.bincount(grams, minlength=BIGRAMS), kind="stable")] = 0.5 ** np.arange(BIGRAMS)
        by_size = np.lexsort((np.bincount(np.repeat(np.arange(len(keys)), sizes), weight[grams], len(keys)), sizes))
        ordered = sizes[by_size]
        within = np.arange(len(keys)) - np.searchsorted(ordered, ordered)
        column = np.empty(len(keys), np.int64)
        column[by_size] = self.first[ordered] * WORD_SETS + within
        width = int(self.first[-1]) * WORD_SETS
        self.key, self.size = np.zeros(width, np.int64), np.zeros(width, np.int64)
        self.key[column], self.size[column] = np.arange(len(keys)), sizes
        owner = np.repeat(column, sizes)
        by_owner = np.argsort(owner, kind="stable")
        owner, grams = owner[by_owner], grams[by_owner]
        self.bits = np.zeros((BIGRAMS, width // 8), np.uint8)
        bunches = np.zeros((BIGRAMS, width // 64), np.uint8)
        for start in range(0, width, 4096):
            end = min(width, start + 4096)
            a, b = np.searchsorted(owner, [start, end])
            marks = np.zeros((BIGRAMS, end - start), bool)
            marks[grams[a:b], owner[a:b] - start] = True
            part = np.packbits(marks, axis=1, bitorder="little")
            self.bits[:, start // 8 : end // 8] = part
            bunches[:, start // 64 : end // 64] = np.packbits(part != 0, axis=1, bitorder="little")
        self.bunches = bunches.view(np.uint64)
        self._needs: dict[int, list[tuple[int, int, int]]] = {}

    def needs(self, n: int, max_distance: float) -> list[tuple[int, int, int]]:
        """(first word, end, least overlap) of the sets that a set of ``n`` bigrams can be near, without gaps."""
        if n not in self._needs:
            sizes, shared = np.arange(len(self.first) - 1), np.arange(n + 1)[:, None]
            near = (shared > 0) & (shared <= sizes) & (1.0 - shared / np.maximum(n + sizes - shared, 1) < max_distance)
            possible = np.flatnonzero(near.any(axis=0))
            least = near.argmax(axis=0)[possible]
            runs = np.split(np.arange(len(possible)), np.flatnonzero(np.diff(least)) + 1) if len(possible) else []
            found = [(int(self.first[possible[r[0]]]), int(self.first[possible[r[-1]] + 1]), int(least[r[0]])) for r in runs]
            self._needs[n] = [run for run in found if run[0] < run[1]]
        return self._needs[n]

    def near(self, grams: np.ndarray, max_distance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, place among the keys given, distance) of the sets nearer than ``max_distance`` to each row of
        ``grams``, which is a set of bigrams. All rows have the same size."""
        runs = self.needs(grams.shape[1], max_distance)
        if not runs:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        low, high = runs[0][0], runs[-1][1]
        counts = add_bits([self.bunches[g, low:high] for g in grams.T])
        enough = np.empty((len(grams), high - low), np.uint64)
        for start, end, least in runs:
            enough[:, start - low : end - low] = at_least([c[:, start - low : end - low] for c in counts], least)
        row, word = np.nonzero(enough)
        hits = np.flatnonzero(np.unpackbits(enough[row, word].view(np.uint8), bitorder="little").view(bool))
        row, bunch = row[hits >> 6], (word[hits >> 6] + low) * 64 + (hits & 63)
        fewest = min(least for _, _, least in runs)
        parts = [self._near_members(grams, row[a : a + BUNCHES_AT_ONCE], bunch[a : a + BUNCHES_AT_ONCE], fewest, max_distance)
                 for a in range(0, max(1, len(row)), BUNCHES_AT_ONCE)]
        row, place, distance = (np.concatenate(p) for p in zip(*parts))
        return row, place, distance

    def _near_members(self, grams: np.ndarray, row: np.ndarray, bunch: np.ndarray, fewest: int, max_distance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``near`` returns, of one bunch per row given."""
        n = grams.shape[1]
        members = np.unpackbits(self.bits.take(grams.T[:, row] * self.bits.shape[1] + bunch), axis=1, bitorder="little")
        shared = members.sum(axis=0, dtype=np.uint8 if n < 256 else np.int64)
        hits = np.flatnonzero(shared >= fewest)
        column, shared = bunch[hits >> 3] * 8 + (hits & 7), shared[hits].astype(np.int64)
        distance = 1.0 - shared / (n + self.size[column] - shared)
        found = distance < max_distance
        return row[hits[found] >> 3], self.key[column[found]], distance[found]


def add_bits(rows: list[np.ndarray]) -> list[np.ndarray]:
    """The sum of rows of bits in every column, as rows of its binary digits, lowest first."""
    digits = []
    while rows:
        carried = []
        while len(rows) > 2:
            a, b, c = rows.pop(), rows.pop(), rows.pop()
            odd, carry = a ^ b, a & b
            rows.append(odd ^ c)
            odd &= c
            carry |= odd
            carried.append(carry)
        if len(rows) == 2:
            carried.append(rows[0] & rows[1])
            rows = [rows[0] ^ rows[1]]
        digits.append(rows[0])
        rows = carried
    return digits


def at_least(digits: list[np.ndarray], least: int) -> np.ndarray:
    """In which columns the number written in ``digits`` is ``least`` (1 or more) or greater."""
    enough = None
    for i, digit in enumerate(digits):
        if least >> i & 1:
            enough = digit if enough is None else digit & enough
        elif enough is not None:
            enough = digit | enough
    return enough


def alike(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The places of ``sizes`` in parts of equal size, each small enough to be compared at once."""
    by_size = np.argsort(sizes, kind="stable")
    for same in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        for start in range(0, len(same), CLIENTS_AT_ONCE):
            yield same[start : start + CLIENTS_AT_ONCE]


class CompanyRows:
    """The company rows of a task in their order, and their different sets."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        self.rows = pa.Table.from_batches(batches).combine_chunks()
        keys = self.rows["skey"].combine_chunks().dictionary_encode()
        # Sets are numbered in the order of their first rows.
        self.sets, owner = keys.dictionary, keys.indices.to_numpy()
        self.weights = np.bincount(owner, self.rows["rows"].to_numpy(), len(self.sets)).astype(np.int64)
        self.by_set = np.argsort(owner, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(self.sets)))])
        self.blocks = [(a, SetBlock(self.sets.slice(a, BLOCK_SETS).to_pylist())) for a in range(0, len(self.sets), BLOCK_SETS)]

    def near(self, grams: np.ndarray, max_distance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, number of the set, distance) of the sets nearer than ``max_distance`` to each row of ``grams``."""
        parts = [(row, a + place, distance) for a, block in self.blocks for row, place, distance in [block.near(grams, max_distance)]]
        row, place, distance = (np.concatenate(p) for p in zip(*parts))
        return row, place, distance

    def first_rows(self, client: np.ndarray, place: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(client, row, distance) of each client's first ``k`` rows of the sets found, by distance, then by the rows' order."""
        sizes = self.first[place + 1] - self.first[place]
        ends = np.cumsum(sizes)
        row = self.by_set[np.arange(sizes.sum()) + np.repeat(self.first[place] - ends + sizes, sizes)]
        client, distance = np.repeat(client, sizes), np.repeat(distance, sizes)
        ranked = np.lexsort((row, distance, client))
        client = client[ranked]
        kept = np.arange(len(client)) - np.searchsorted(client, client) < k
        return client[kept], row[ranked][kept], distance[ranked][kept]


def _search(max_distance: float, nearest: int | None, count: bool):
    """Reads a task's company rows, then finds what is near each client set."""

    def found_rows(known: CompanyRows, clients: pa.Array, which: np.ndarray, place: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
        if count:
            return pa.RecordBatch.from_arrays([clients.take(pa.array(which)), pa.array(place, pa.int64())], names=["skey_c", "partners"])
        if nearest is None:
            return pa.RecordBatch.from_arrays([clients.take(pa.array(which)), known.sets.take(pa.array(place)), pa.array(far)], names=["skey_c", "skey_r", "jaccardDist"])
        which, row, far = known.first_rows(which, place, far, nearest)
        client, start = np.unique(which, return_index=True)
        ids, names = (known.rows[c].take(pa.array(row)).combine_chunks() for c in ("id", "name"))
        near = pa.StructArray.from_arrays([pa.array(far), ids, names], names=["jaccardDist", "id", "name"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(row)), pa.int32()), near)
        return pa.RecordBatch.from_arrays([clients.take(pa.array(client)), lists], names=["skey_c", "near"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_rows, known = [], None
        for batch in batches:
            # Company rows come first.
            companies = int(np.count_nonzero(~batch.column("client").to_numpy(zero_copy_only=False)))
            if companies:
                held_rows.append(batch.slice(0, companies))
            clients = batch.column("skey").slice(companies)
            if not len(clients):
                continue
            if known is None:
                if not held_rows:
                    return
                known = CompanyRows(held_rows)
                held_rows = []
            grams, sizes = bigram_numbers(clients.to_pylist())
            starts = np.cumsum(sizes) - sizes
            which, found, far, held = [], [], [], 0
            for some in alike(sizes):
                row, place, distance = known.near(grams[starts[some][:, None] + np.arange(sizes[some[0]])], max_distance)
                if count:
                    row, place = np.arange(len(some)), np.bincount(row, known.weights[place], len(some)).astype(np.int64)
                elif nearest is not None:
                    ranked = np.lexsort((place, distance, row))
                    ranked = ranked[np.arange(len(row)) - np.searchsorted(row[ranked], row[ranked]) < nearest]
                    row, place, distance = row[ranked], place[ranked], distance[ranked]
                which.append(some[row])
                found.append(place)
                far.append(distance)
                held += len(place)
                if held >= ROWS_AT_ONCE:
                    yield found_rows(known, clients, *map(np.concatenate, (which, found, far)))
                    which, found, far, held = [], [], [], 0
            if held:
                yield found_rows(known, clients, *map(np.concatenate, (which, found, far)))

    return run


def choose_groups(clients: int, companies: int, tasks: int, found: int = 0) -> tuple[int, int]:
    """How many groups to deal company sets and client sets into, for about ``tasks`` pairs of groups.

    A company set is sent once per group of clients, a client set once per group of companies,
    and each time up to ``found`` rows come back for it. The fewest rows win.
    """
    least = max(1, -(-companies // TASK_SETS))
    most_down = max(1, -(-clients // LEAST_CLIENTS))
    choices = [(across, min(most_down, -(-tasks // across))) for across in range(least, max(least, min(tasks, companies // LEAST_COMPANIES)) + 1)]
    busiest = max(min(tasks, across * down) for across, down in choices)
    return min((c for c in choices if min(tasks, c[0] * c[1]) == busiest), key=lambda c: companies * c[1] + clients * c[0] * (1 + found))


def _deal(sets_c: DataFrame, sets_r: DataFrame, order: list[str], found: int = 0) -> DataFrame:
    """Both sides' sets, so that every client set meets every company set in one task, where
    company sets come first, by the columns ``order``, which they keep."""
    across, down = choose_groups(sets_c.count(), sets_r.count(), sets_c.sparkSession.sparkContext.defaultParallelism, found)

    def group(groups: int):
        return F.pmod(F.xxhash64("skey"), F.lit(groups)).cast("int")

    c = sets_c.select(F.lit(True).alias("client"), "skey", (group(down) * across).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("other"))
    r = sets_r.select(
        F.lit(False).alias("client"), "skey", group(across).alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit((down - 1) * across), F.lit(across))).alias("other"), "rows", *order,
    )
    both = r.unionByName(c, allowMissingColumns=True).withColumn("task", F.col("own") + F.col("other"))
    dealt = both.repartitionById(down * across, "task").sortWithinPartitions("client", *order)
    return dealt.select("client", "skey", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), *order)


def near_sets(sets_c: DataFrame, sets_r: DataFrame, max_distance: float) -> DataFrame:
    """(skey_c, skey_r, jaccardDist) of the pairs of sets with a distance below ``max_distance``.

    Both sides hold each set once, as ``skey``.
    """
    dealt = _deal(sets_c, sets_r.withColumn("rows", F.lit(1)), [])
    return dealt.mapInArrow(_search(max_distance, None, False), "skey_c string, skey_r string, jaccardDist double")


def nearest_rows(sets_c: DataFrame, rows_r: DataFrame, max_distance: float, nearest: int) -> DataFrame:
    """(skey_c, near): for each client set the first ``nearest`` company rows with a distance below
    ``max_distance``, by distance, id and name, as an array of (jaccardDist, id, name).

    ``rows_r`` are company rows (skey, id, name). Client sets without any near row are left out.
    """
    found = f"array<struct<jaccardDist: double, id: {rows_r.schema['id'].dataType.simpleString()}, name: string>>"
    dealt = _deal(sets_c, rows_r.select("skey", "id", "name", F.lit(1).alias("rows")), ["id", "name"], nearest)
    parts = dealt.mapInArrow(_search(max_distance, nearest, False), f"skey_c string, near {found}")
    # Each group of companies has found its own nearest.
    near = F.sort_array(F.flatten(F.collect_list("near")))
    return parts.groupBy("skey_c").agg(F.slice(near, 1, nearest).alias("near"))


def count_near_rows(sets_c: DataFrame, sets_r: DataFrame, max_distance: float) -> DataFrame:
    """(skey_c, partners): how many company rows are nearer than ``max_distance`` to each client
    set that has any; ``sets_r`` tells in ``rows`` how many hold each set."""
    counted = _deal(sets_c, sets_r, []).mapInArrow(_search(max_distance, None, True), "skey_c string, partners long")
    return counted.groupBy("skey_c").agg(F.sum("partners").alias("partners")).where("partners > 0")
