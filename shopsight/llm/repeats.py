"""Finds stretches of a text that repeat a passage over and over, and collapses them to one copy.

A run is a stretch of words that agree with the words one period before them and
that no neighbouring word continues.  Every run of four periods holds a block of
words that starts at a multiple of its own length, a power of two, and occurs
again one period later.  So each such block asks for its next occurrences in the
window where the period can lie.  The suffix array keeps all occurrences of a
block side by side, and a wavelet tree over it finds the first one from a given
place on.  Occurrences in so short a window are evenly spaced.  One or two of them
are candidates themselves; three or more belong to stretches of a shorter period,
and only the distance between two stretches' ends can be a longer one.  Every
candidate is then extended as far as it goes.

A text of n words takes O(n log n) steps however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and its period at least so many times.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Texts are searched together until they have so many words.
WORDS_TOGETHER = 100_000


class WaveletTree:
    """Finds values in any part of a list of whole numbers from 0 to below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` among those numbered low to below high; -1 if there is none."""
        smaller, (start, end) = np.zeros(len(low), np.int64), (low, high)
        for bit, zeros in self.levels:
            one = (least >> bit & 1).astype(bool)
            a, b = zeros[start], zeros[end]
            smaller += np.where(one, b - a, 0)
            start, end = np.where(one, start - a + zeros[-1], a), np.where(one, end - b + zeros[-1], b)
        found = smaller < high - low
        rank, value = np.where(found, smaller, 0), np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        return np.where(found, value, -1)


class Suffixes:
    """The sorted suffixes of a list of numbers.

    ``ranks[k][i]`` is the place of the first suffix that shares its first 2^k
    numbers with the suffix from i on.
    """

    def __init__(self, numbers: np.ndarray):
        size = len(numbers)
        self.order = np.argsort(numbers, kind="stable")
        rank = np.zeros(size, np.int64)
        rank[self.order] = self._starts(numbers[self.order], np.arange(size))
        self.ranks = [rank]
        places = np.arange(size)
        while True:
            # only suffixes that still share their place with others are sorted again
            shared = np.bincount(rank, minlength=size)[rank[self.order[places]]] > 1
            places = places[shared]
            if not len(places):
                return
            suffixes, step = self.order[places], 1 << len(self.ranks) - 1
            later = suffixes + step
            key = rank[suffixes] * (size + 1) + np.where(later < size, rank[np.minimum(later, size - 1)] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            self.order[places] = suffixes[by_key]
            rank = rank.copy()
            rank[suffixes[by_key]] = self._starts(key[by_key], places)
            self.ranks.append(rank)

    @staticmethod
    def _starts(sorted_keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        new = np.ones(len(places), bool)
        new[1:] = sorted_keys[1:] != sorted_keys[:-1]
        return places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))] if len(places) else places

    def alike_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers agree from the different places a and b on."""
        length, size = np.zeros(len(a), np.int64), len(self.order)
        for k in reversed(range(len(self.ranks))):
            inside = np.maximum(a, b) + length < size
            x, y = (np.where(inside, p + length, 0) for p in (a, b))
            length += np.where(inside & (self.ranks[k][x] == self.ranks[k][y]), 1 << k, 0)
        return length

    def alike_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers agree just before the different places a and b."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            x, y = (p - length - (1 << k) for p in (a, b))
            inside = np.minimum(x, y) >= 0
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            length += np.where(inside & (self.ranks[k][x] == self.ranks[k][y]), 1 << k, 0)
        return length


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """A row (start, length, period) for each run of a list of numbers, by start and period."""
    none = np.zeros((0, 3), np.int64)
    if len(numbers) < LEAST_WORDS:
        return none
    suffixes = Suffixes(numbers)
    tree = WaveletTree(suffixes.order)
    found = [none]
    for k, rank in enumerate(suffixes.ranks[1:], 1):
        block = 1 << k
        # a run of period p holds a block of this length in its first three periods if 2 * block - 1 <= 3 * p
        nearest, farthest = -(-(2 * block - 1) // 3), (4 * block - 2) // 3
        at = np.arange(0, len(numbers) - block, block)
        low = rank[at]
        high = low + np.bincount(rank, minlength=len(rank))[low]
        at, low, high = (x[high - low > 1] for x in (at, low, high))
        limit, occurrences = at + farthest, [at + nearest - 1]
        for _ in range(3):
            after = tree.successor(low, high, np.minimum(occurrences[-1] + 1, len(numbers)))
            occurrences.append(np.where((after >= 0) & (after <= limit), after, len(numbers)))
        _, first, second, third = occurrences
        several = third < len(numbers)
        candidates = [(at, first - at), (at, second - at)]
        here, there, short = at[several], first[several], (second - first)[several]
        if len(here):
            ends = [x + suffixes.alike_after(x, x + short) for x in (here, there)]
            starts = [x - suffixes.alike_before(x, x + short) for x in (here, there)]
            candidates += [(here, ends[1] - ends[0]), (here, starts[1] - starts[0])]
        place, period = (np.concatenate(x) for x in zip(*candidates))
        fits = (period > 0) & (place + period < len(numbers))
        place, period = place[fits], period[fits]
        before = suffixes.alike_before(place, place + period)
        length = before + suffixes.alike_after(place, place + period) + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack([place - before, length, period], 1)[long], axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # the same stretch also repeats with every multiple of its period
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text's words."""
    codes: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    numbers = np.fromiter((codes.setdefault(w, len(codes)) for words in texts for w in words), np.int64, sizes.sum())
    # each text has numbers of its own, so nothing repeats across texts
    runs = find_runs(numbers + np.repeat(np.arange(len(texts)), sizes) * len(codes))
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(runs[:, 0], ends)
    return [part - [start, 0, 0] for part, start in zip(np.split(runs, cuts[:-1]), ends - sizes)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only those of its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0))


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        first = 0
        while first < len(texts):
            group, size, last = [], 0, first
            while last < len(texts) and size < WORDS_TOGETHER:
                # white space is the same six characters here as between words
                group.append((texts[last].as_py() or b"").split())
                size += len(group[-1])
                last += 1
            runs = runs_of_texts(group)
            whole = np.concatenate(runs)
            structs = pa.StructArray.from_arrays([pa.array(c) for c in whole.T.copy()], fields=list(RUNS.value_type))
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:last], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
                 pa.array(map(collapsed, group, runs), pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
            first = last


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its ``runs`` and its ``collapsed`` text.

    ``runs`` lists (start, length, period) of each run of at least 6 words and 4
    periods, by start and period; words are numbered from 0.  ``collapsed`` is the
    text with single spaces between its words, of each run only the first period.
    A NULL text counts as empty: no runs and an empty text.  A long text is
    searched as a whole, in memory of about 500 bytes a word.  Repeated rows give
    repeated results; columns other than doc_id and text are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, the run with the most periods and digests of all runs and the collapsed text.

    The columns are doc_id, n_runs, start, length, period, exponent_milli,
    runs_sha256 and collapsed_sha256.  Of equally many periods, the earliest run
    counts, then the one of the shorter period.
    """
    best = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = collapse_repeats(docs).withColumn("best", best)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
