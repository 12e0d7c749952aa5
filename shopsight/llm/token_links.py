"""Links the tokens of two tokenizers that end at the same place of a text.

Both tokenizers cut the same bytes.  Where a token of each ends, the text falls
into groups, and the two last tokens of a group are linked.  How often a pair of
ids is linked in the whole corpus tells how well the two fit each other.

The first pass over the documents tokenises them and counts the pairs of each task.  One of two linked
tokens ends with the other's bytes, so there are fewer different pairs than both
vocabularies have bytes, whatever the corpus.  The distinct ones get a minimal
perfect hash: n pairs have the numbers 0 to n - 1, and a pair's number is computed
rather than searched.  The counts become dense vectors of n numbers, which are
summed in a tree.  The second pass links each document again and looks its pairs
up, checking each against the pair that has its number.

Tokenising costs far more than linking, so the second pass reads the ids that the
first one wrote.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.pack_sequences import encoding, ranks_file
from shopsight.llm.language import vocabulary_file
from shopsight.llm.tables import few_texts, read_table, written
from shopsight.llm.words import mix

#: Ids of the first tokenizer that are linked at once.
TOKENS_TOGETHER = 250_000
#: How many count vectors become one in each step of the tree.
SUMMED_AT_ONCE = 16
#: A pair of ids as one number: the first tokenizer's id in the upper half.
PAIR_BITS = 32


class PerfectHash:
    """Numbers n different keys from 0 to n - 1.

    Keys that meet no other at their place in the first table get that place;
    the others try a second table, and so on.  A key's number is how many places
    are taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.tables, self.before, taken, left = [], [], 0, keys
        while len(left):
            place = self._places(left, len(self.tables), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.tables.append(alone)
            self.before.append(np.cumsum(alone) - alone + taken)
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.zeros(taken, keys.dtype)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(table * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for i, (alone, before) in enumerate(zip(self.tables, self.before)):
            place = self._places(keys[left], i, len(alone))
            here = alone[place]
            found[left[here]] = before[place[here]]
            left = left[~here]
        return found

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for keys that were not given at first."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        numbers = self._numbers(keys)
        return np.where(self.keys[numbers] == keys, numbers, -1)


def id_type(lengths: list[np.ndarray]) -> np.dtype:
    """How ids are written: as the smallest numbers that hold those of both vocabularies."""
    return np.min_scalar_type(max(map(len, lengths)) - 1)


def id_offsets(column: pa.BinaryArray, size: int) -> np.ndarray:
    """Where each row's ids, of ``size`` bytes each, begin and end in the column's buffer."""
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // size


class Tokens:
    """The ids of some texts by both tokenizers, one text after another, and where the texts' ids begin in each."""

    def __init__(self, batch: pa.RecordBatch, lengths: list[np.ndarray]):
        self.ids, self.first, kind = [], [], id_type(lengths)
        for column in (batch["a"], batch["b"]):
            offsets = id_offsets(column, kind.itemsize)
            ids = np.frombuffer(column.buffers()[2] or b"", np.uint8)[:offsets[-1] * kind.itemsize].view(kind)
            self.ids.append(ids[offsets[0]:offsets[-1]].astype(np.int64))
            self.first.append(offsets - offsets[0])
        # each text has the same bytes in both, so ends agree across texts as well
        ends = [np.cumsum(size[ids]) for size, ids in zip(lengths, self.ids)]
        #: The last token of each group, by both tokenizers.
        self.last = np.intersect1d(*ends, assume_unique=True, return_indices=True)[1:]
        self.pairs = self.ids[0][self.last[0]] << PAIR_BITS | self.ids[1][self.last[1]]
        #: Where the texts' groups begin.
        self.groups = np.searchsorted(self.last[0], self.first[0])

    def written(self) -> list[str]:
        """Each text's groups: ``a1,a2|b1;a3|b2,b3``."""
        ordered = np.empty(len(self.ids[0]) + len(self.ids[1]), object)
        sizes = [np.diff(last, prepend=-1) for last in self.last]
        for own, (ids, last, ending) in enumerate(zip(self.ids, self.last, "|;")):
            # a group's second tokens come after its first ones
            others = np.cumsum(sizes[1 - own]) - (0 if own else sizes[1 - own])
            signs = _signs(1 << int(ids.max(initial=0)).bit_length(), ending)
            ends = np.zeros(len(ids), np.int64)
            ends[last] = len(signs) // 2
            ordered[np.arange(len(ids)) + np.repeat(others, sizes[own])] = signs[ids + ends]
        cuts = (self.first[0] + self.first[1]).tolist()
        return ["".join(ordered[start:end].tolist())[:-1] for start, end in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def _signs(size: int, ending: str) -> np.ndarray:
    """The ids below ``size`` as text with a comma, then with ``ending``."""
    return np.array([f"{i}{sign}" for sign in (",", ending) for i in range(size)], object)


def slices(batches: Iterator[pa.RecordBatch], lengths: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """The batches in slices of about TOKENS_TOGETHER ids; no text is cut."""
    for batch in batches:
        offsets, row = id_offsets(batch["a"], id_type(lengths).itemsize) if len(batch) else None, 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + TOKENS_TOGETHER, "right")) - 1)
            part = batch.slice(row, end - row)
            yield part, Tokens(part, lengths)
            row = end


def tokenise(docs: DataFrame, ranks: bytes, model: bytes, lengths: list[np.ndarray]) -> DataFrame:
    """(doc_id, a, b, pairs, n): each text's ids by both tokenizers, as bytes, and each task's linked pairs with counts.

    A text that is NULL or empty, or that the second tokenizer changes, has no ids.
    The pairs are in rows of their own, one for each task; ``pairs`` is NULL in all others.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, kind = encoding(ranks), _pieces(model), id_type(lengths)
        spelled, pairs, counts = piece_bytes(second), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(*columns: pa.Array | list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * 4])],
                                              ["doc_id", "a", "b", "pairs", "n"])

        for batch in few_texts(batches):
            found = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                ids = second.encode(text) if text else []
                # byte-level tokens always keep the text
                if b"".join(map(spelled.__getitem__, ids)) != (" " + text).encode():
                    text, ids = "", []
                found[0].append(np.array(first.encode_ordinary(" " + text) if text else [], kind).tobytes())
                found[1].append(np.array(ids, kind).tobytes())
            out = rows(batch["doc_id"], *found, *[[None] * len(batch)] * 2)
            own = np.unique(Tokens(out, lengths).pairs, return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, own[0]]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, own[1]]), len(pairs)).astype(np.int64)
            yield out
        yield rows([None], [b""], [b""], [pairs.tobytes()], [counts.tobytes()])

    return docs.mapInArrow(encode, "doc_id long, a binary, b binary, pairs binary, n binary")


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


def token_lengths(ranks: bytes, model: bytes) -> list[np.ndarray]:
    """How many bytes each token has, by id, for both tokenizers."""
    table = {int(rank): len(base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines())}
    return [np.array([table[i] for i in range(len(table))]), np.array([len(x) for x in piece_bytes(_pieces(model))])]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for vector in batch["counts"]:
            total = total + np.frombuffer(vector.as_py(), np.int64)
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def count_links(partial: DataFrame) -> tuple[PerfectHash, np.ndarray]:
    """The distinct linked pairs and, by their numbers, how many links each has; ``partial`` holds (pairs, n) of tasks."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in batch["pairs"]:
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(pairs.as_py(), np.int64))], ["pair"])

    spark = partial.sparkSession
    distinct = partial.mapInArrow(spread, "pair long").distinct()
    distinct = np.sort(np.array([r["pair"] for r in distinct.collect()], np.int64))
    numbered = spark.sparkContext.broadcast(PerfectHash(distinct))

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbered.value
        total = np.zeros(len(number.keys), np.int64)
        for batch in batches:
            for pairs, n in zip(batch["pairs"], batch["n"]):
                # a task's pairs are distinct
                total[number(np.frombuffer(pairs.as_py(), np.int64))] += np.frombuffer(n.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    left = spark.sparkContext.defaultParallelism
    vectors = partial.coalesce(left).mapInArrow(dense, "counts binary")
    while left > 1:
        left = -(-left // SUMMED_AT_ONCE)
        vectors = vectors.repartition(left).mapInArrow(_summed, "counts binary")
    rows = vectors.collect()
    return numbered.value, sum((np.frombuffer(r["counts"], np.int64) for r in rows), np.zeros(len(distinct), np.int64))


LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def link_tokens(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """One row per document with the tokens of two tokenizers linked: doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum and groups.

    Both tokenizers read the text after a space.  ``groups`` lists the ids between
    places where both have a token's end, as in ``a1,a2|b1;a3|b2,b3``.  ``n_best``
    counts the links whose pair is the most frequent in all ``docs`` for its second
    id, ties included; ``count_sum`` adds up their pairs' frequencies.  A text that
    is NULL or empty, or that a tokenizer does not keep byte for byte, has no tokens:
    zeros and empty groups.  Repeated rows count as often as they come; columns other
    than doc_id and text are ignored.  The paths name a byte-level rank file and a
    SentencePiece model on the driver.
    """
    with open(ranks_path, "rb") as ranks_of, open(pieces_path, "rb") as pieces_of:
        ranks, pieces = ranks_of.read(), pieces_of.read()
    lengths = token_lengths(ranks, pieces)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    tokens = written(tokenise(docs, ranks, pieces, lengths), "token-links")
    numbered, counts = count_links(tokens.where("pairs is not null").select("pairs", "n"))
    seconds = numbered.keys & (1 << PAIR_BITS) - 1
    highest = np.zeros(seconds.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, seconds, counts)
    # at most as many entries as the vocabularies have bytes
    shared = docs.sparkSession.sparkContext.broadcast((numbered, counts, counts == highest[seconds]))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, count, best = shared.value
        for part, linked in slices(batches, lengths):
            at = number(linked.pairs)
            n_links = np.diff(linked.groups)
            totals = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[linked.groups]) for x in (best, count)]
            columns = [*map(np.diff, linked.first), n_links, n_links, *totals]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(linked.written(), pa.string())],
                [x.split()[0] for x in LINKED.split(", ")])

    return tokens.where("pairs is null").select("doc_id", "a", "b").mapInArrow(link, LINKED)


def run_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links byte-level and SentencePiece tokens of all ``documents``, with a digest of each document's groups."""
    linked = link_tokens(read_table(spark, folder, "documents"), ranks_file(), vocabulary_file())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return linked.withColumn("groups_sha256", digest).drop("groups")
