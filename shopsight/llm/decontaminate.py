"""Finds benchmark passages in documents by winnowed fingerprints.

Of every run of nine consecutive 5-word hashes, the smallest is kept as a
fingerprint, in documents and benchmark items alike.  Thirteen shared words
hold nine shared hashes, so both sides keep the same one: no shared passage of
13 words or more can be missed.  Each common fingerprint aligns a document with
an item, and the match is extended word by word in both directions.

Items shorter than 13 words count as one passage; their first words' hash is
looked up among all runs of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table, written
from shopsight.llm.words import Words, byte_class, text_slices, words_of

#: Words are runs of 0-9, a-z and characters beyond ASCII.
WORD_BYTES = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
PASSAGE_WORDS = 13
GRAM = 5
#: A document is contaminated if at least one in this many of its words lies in a passage.
HIT_SHARE = 20
#: Benchmark text that one broadcast index may hold; more is matched in further passes.
INDEX_BYTES = 16 << 20

MARKS = "n_words long, hits array<int>, items array<string>"


def sliding(x: np.ndarray, width: int, op: np.ufunc) -> np.ndarray:
    """``op`` over each run of ``width`` values (shorter input: one value)."""
    done = 1
    while done < width and len(x) > 1:
        step = min(done, width - done, len(x) - 1)
        x, done = op(x[:-step], x[step:]), done + step
    return x


def fingerprints(grams: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of a run of ``width`` hashes that holds them."""
    if len(grams) <= width:
        return np.flatnonzero(grams == grams.min()) if len(grams) else np.zeros(0, np.int64)
    low = np.zeros(len(grams) + width - 1, np.uint64)
    low[width - 1:len(grams)] = sliding(grams, width, np.minimum)
    return np.flatnonzero(sliding(low, width, np.maximum) == grams)


@dataclass
class Index:
    """Benchmark items and their fingerprints: for each hash, (item, place) pairs."""

    names: list[str | None] = field(default_factory=list)
    items: list[np.ndarray] = field(default_factory=list)
    places: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    short: dict[int, dict[int, list[tuple[int, int]]]] = field(default_factory=dict)

    def add(self, name: str | None, text: str | None) -> None:
        data = (text or "").encode()
        words = words_of(np.frombuffer(data, np.uint8), np.array([0, len(data)]), WORD_BYTES)
        count = len(words.hashes)
        if not count:
            return
        item = len(self.items)
        self.names.append(name)
        self.items.append(words.hashes)
        if count >= PASSAGE_WORDS:
            grams = words.grams(GRAM)
            for place in fingerprints(grams, PASSAGE_WORDS - GRAM + 1):
                self.places.setdefault(int(grams[place]), []).append((item, int(place)))
        else:
            gram = min(count, GRAM)
            self.short.setdefault(gram, {}).setdefault(int(words.grams(gram)[0]), []).append((item, 0))

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(word, item, place in the item) wherever a fingerprint is shared."""
        for gram, table in [(GRAM, self.places), *self.short.items()]:
            grams = words.grams(gram)
            if not table or not len(grams):
                continue
            at = np.arange(len(grams))
            if table is self.places:
                at = fingerprints(grams, PASSAGE_WORDS - GRAM + 1)
            known = np.sort(np.fromiter(table, np.uint64, len(table)))
            near = known[np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)]
            for word in at[near == grams[at]]:
                for item, place in table[int(grams[word])]:
                    yield int(word), item, place


def _run(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal."""
    n = min(len(a), len(b))
    other = np.flatnonzero(a[:n] != b[:n])
    return int(other[0]) if len(other) else n


def _matches(index: Index, words: Words) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, end): the longest matches that hold a whole passage."""
    ends: dict[tuple[int, int, int], int] = {}
    for word, item, place in index.candidates(words):
        text = int(np.searchsorted(words.first, word, "right")) - 1
        line = (text, item, word - place)
        if word < ends.get(line, 0):
            continue  # inside a match that has been seen
        own, known = words.hashes[words.first[text]:words.first[text + 1]], index.items[item]
        at = word - int(words.first[text])
        back = _run(own[:at][::-1], known[:place][::-1])
        ahead = _run(own[at:], known[place:])
        ends[line] = word + ahead
        if back + ahead >= min(PASSAGE_WORDS, len(known)):
            yield text, item, at - back, at + ahead


def _marker(index):
    """A step over (text, n_words, hits, items, ...) that adds what it finds to the last three."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
            counts = np.zeros(len(texts), np.int64)
            for row, data, offsets in text_slices(texts):
                words = words_of(data, offsets, WORD_BYTES)
                counts[row:row + len(offsets) - 1] = np.diff(words.first)
                for text, item, start, end in _matches(index.value, words):
                    spans, items = found.setdefault(row + text, ([], set()))
                    spans.append((start, end))
                    items.add(index.value.names[item])
            earlier_hits, earlier_items = batch["hits"], batch["items"]
            hits, items = [], []
            for i in range(len(texts)):
                spans, names = found.get(i, ((), ()))
                own = [np.arange(*s, dtype=np.int32) for s in spans]
                before = earlier_hits[i].values if earlier_hits[i].is_valid else None
                if own:
                    own += [before.to_numpy()] if before is not None else []
                    hits.append(np.unique(np.concatenate(own)))
                else:
                    hits.append(before.to_numpy() if before is not None else None)
                items.append(sorted({*names, *(earlier_items[i].as_py() or ())} - {None}))
            new = {"n_words": pa.array(counts), "hits": pa.array(hits, pa.list_(pa.int32())),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(
                [new.get(name, column) for name, column in zip(batch.schema.names, batch.columns)],
                batch.schema.names)
    return mark


def mark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, hits (places of words inside benchmark passages) and items (their item ids).

    A passage is any 13 consecutive words of an item, or a whole item of fewer.
    NULL texts and texts without words have no hits; items without words match
    nothing; an item without an id marks words but is not named.  Repeated items
    count once by id.  The benchmark is indexed in parts of about 8 MB of text,
    each broadcast and matched in a pass of its own; what a pass found is written
    before the next one, so that tasks hold a single index however many there are.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 2 * size // INDEX_BYTES + 1
    own = [c for c in docs.columns if c.lower() not in ("n_words", "hits", "items")]
    marked = docs.select(*own, F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("array<int>").alias("hits"),
                         F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        if part:
            marked = written(marked, "decontamination")
        index = Index()
        for item in items.where(F.expr(f"pmod(xxhash64(text), {parts}) = {part}")).toLocalIterator():
            index.add(item["item_id"], item["text"])
        marked = marked.mapInArrow(_marker(spark.sparkContext.broadcast(index)), marked.schema)
    return marked


def is_contaminated():
    """At least one word in 20 lies in a benchmark passage."""
    return F.expr(f"hits is not null and {HIT_SHARE} * size(hits) >= n_words")


def items_digest(items):
    """The SHA-256 digest of sorted item ids, joined by commas."""
    return F.sha2(F.concat_ws(",", items), 256)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", F.expr("if(hits is null, 0, size(hits))").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), items_digest("items").alias("items_sha256"),
        is_contaminated().alias("contaminated"))
