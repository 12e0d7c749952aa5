"""Packs tokenised documents into as few training sequences as possible.

Only how many pieces there are of each length matters for the packing, so a
table of at most ``capacity`` counts describes the whole corpus.  Bin completion
works on these counts: the largest remaining length opens a sequence, its
undominated fillings are tried with the least waste first, each for as many
sequences as the counts allow, and a branch is left once its waste rules out
fewer sequences than the best packing known.  That best packing is at first the
best-fit one.  Spark then hands the planned places to the pieces by their rank
among those of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from shopsight.llm.tables import few_texts, read_table, written

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Branches tried beyond the best-fit packing: at least so many, and so many for each distinct length.
BRANCHES, LENGTH_BRANCHES = 2_000, 4
#: Lengths tried in search of a branch's fillings, useless ones included.
TRIES = 1_000

Filling = tuple[int, ...]
Step = tuple[int, Filling]  # how many sequences, and the lengths in each


def fillings(counts: list[int], capacity: int, tries: int = TRIES) -> Iterator[Filling]:
    """Fillings around the largest length left: those without waste as they are found, then the others, least waste first.

    A filling is undominated if no length left over fits in beside it or in the
    place of a smaller one.  Only such fillings are given.  The search ends after
    ``tries`` lengths, but not before it has found a filling.  ``counts`` may
    change in between if it is restored before the next filling is asked for.
    """
    largest = max(length for length, n in enumerate(counts) if n)
    lengths = [x for x in range(min(largest, capacity - largest), 0, -1) if counts[x]]
    fits = [0] * (capacity + 1)
    for i, x in reversed(list(enumerate(lengths))):
        fits[x] = i + 1
    for x in range(1, capacity + 1):
        fits[x] = fits[x] or fits[x - 1]
    wasteful: list[tuple[int, Filling]] = []
    found = False

    def extend(index: int, room: int, chosen: dict[int, int]) -> Iterator[Filling]:
        nonlocal tries, found
        last = True
        for i in range(max(index, fits[room] - 1), len(lengths) if fits[room] else 0):
            x = lengths[i]
            for n in range(min(counts[x] - (x == largest), room // x), 0, -1):
                tries -= 1
                if tries < 0 and found:
                    return
                last = False
                yield from extend(i + 1, room - n * x, {**chosen, x: n + (x == largest)})
        if last:
            free = chosen if chosen.get(largest, 1) > 1 else chosen.keys() - {largest}
            dominated = any(counts[y] > chosen.get(y, 0) for x in (0, *free) for y in range(x + 1, min(x + room, largest) + 1))
            if not dominated:
                found = True
                filling = tuple(x for x, n in chosen.items() for _ in range(n))
                if room:
                    wasteful.append((room, filling))
                else:
                    yield filling

    yield from extend(0, capacity - largest, {largest: 1})
    yield from (filling for _, filling in sorted(wasteful, key=lambda x: x[0]))


def _times(counts: list[int], filling: Filling) -> int:
    return min(counts[x] // n for x, n in Counter(filling).items())


def _use(counts: list[int], step: Step, sign: int = -1) -> None:
    for x in step[1]:
        counts[x] += sign * step[0]


def best_fit(counts: list[int], capacity: int) -> list[Step]:
    """The largest length left opens a sequence, and the largest that fits follows, again and again."""
    counts, steps = list(counts), []
    while any(counts):
        room, filling, left = capacity, [], list(counts)
        while x := next((x for x in range(min(room, len(left) - 1), 0, -1) if left[x]), 0):
            filling.append(x)
            left[x] -= 1
            room -= x
        steps.append((_times(counts, tuple(filling)), tuple(filling)))
        _use(counts, steps[-1])
    return steps


def sequences(steps: list[Step]) -> int:
    return sum(times for times, _ in steps)


def plan_packing(counts: list[int], capacity: int, branches: int | None = None) -> list[Step]:
    """A packing of ``counts[length]`` pieces of each length into few sequences of ``capacity``.

    The search ends at the least number that the pieces' total length allows, or
    after ``branches``; by default these grow with the number of distinct lengths,
    as a packing takes about as many steps.
    """
    if branches is None:
        branches = max(BRANCHES, LENGTH_BRANCHES * sum(n > 0 for n in counts))
    total = sum(x * n for x, n in enumerate(counts))
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    left, steps, waste = list(counts), [], 0

    def choices() -> Iterator[Step]:
        """Each filling for as many sequences as the counts allow, then for fewer, down to one."""
        for filling in fillings(left, capacity):
            times = _times(left, filling)
            while times:
                yield times, filling
                times //= 2

    options = [choices()] if any(left) else []
    while options and branches and sequences(best) > least:
        branches -= 1
        allowed = (sequences(best) - 1) * capacity - total - waste
        choice = next(options[-1], None)
        if choice is None:
            options.pop()
            if steps:
                times, done = steps.pop()
                _use(left, (times, done), 1)
                waste -= times * (capacity - sum(done))
            continue
        times, filling = choice
        rest = capacity - sum(filling)
        times = min(times, allowed // rest if rest else times)
        if times <= 0:
            continue
        steps.append((times, filling))
        _use(left, steps[-1])
        waste += times * rest
        if any(left):
            options.append(choices())
        else:
            best = list(steps)
            options.append(iter(()))
    return best


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file's content."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def _tokenise(ranks: bytes, capacity: int, keep_ids: bool):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, places = TaskContext.get().partitionId(), [0] * (capacity + 1)
        encode = encoding(ranks).encode
        for batch in few_texts(batches):
            rows, all_ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT], np.uint32)
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    own = ids[start:end]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.astype("<u4").tobytes()), task,
                                 places[len(own)]))
                    if keep_ids:
                        all_ids.append(own.astype(np.int32))
                    places[len(own)] += 1
                    start, end, piece = end, end + capacity, piece + 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)]
            names = [x.split()[0] for x in PIECES.split(", ")]
            if keep_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [*names, "ids"][:len(columns)])
    return tokenise


def _seats(steps: list[Step]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: from which rank on pieces go to which first sequence, at which offset."""
    seats: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter[int] = Counter()
    first = 0
    for times, filling in steps:
        offset = 0
        for x in filling:
            seats.setdefault(x, []).append((taken[x], first, offset))
            taken[x] += times
            offset += x
        first += times
    return {x: tuple(np.array(rows, np.int64).T) for x, rows in seats.items()}


def pack_sequences(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, if kept, its token ids.

    A document is its text's token ids and an end mark.  Only documents longer
    than ``capacity`` are cut; their first piece takes the remainder.  NULL and
    empty texts are the end mark alone.  Repeated rows are packed as often as
    they come.  Columns other than doc_id and text are ignored.  ``ranks_path``
    names the tokenizer's rank file on the driver.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = written(docs.mapInArrow(_tokenise(ranks, capacity, keep_ids), PIECES + ", ids array<int>" * keep_ids),
                     "packing")
    tasks = written(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "packing")
    counts = [0] * (capacity + 1)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    seats = _seats(plan_packing(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(tasks, ["task", "length"])
              .withColumn("place", F.col("place") + F.col("before")).drop("task", "before"))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks_ = batch["length"].to_numpy(), batch["place"].to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for x in np.unique(lengths):
                own = np.flatnonzero(lengths == x)
                since, first, at = seats[int(x)]
                step = np.searchsorted(since, ranks_[own], "right") - 1
                sequence[own] = first[step] + ranks_[own] - since[step]
                offset[own] = at[step]
            names = [n for n in batch.schema.names if n != "place"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    kinds = dict(ranked.dtypes)
    schema = ", ".join(f"{n} {kinds[n]}" for n in ranked.columns if n != "place")
    packed = ranked.mapInArrow(seat, schema + ", sequence_id long, offset long")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                         *["ids"] * keep_ids)


def ranks_file(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all ``documents`` into sequences of 1,024 tokens and returns each piece's place."""
    return pack_sequences(read_table(spark, folder, "documents"), ranks_file(), keep_ids=False)
