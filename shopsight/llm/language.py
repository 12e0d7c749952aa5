"""Identifies a text's language with unigram models over word pieces.

Every language has a probability for each piece of a fixed public vocabulary.  A
word can be cut into pieces in many ways; its probability is the sum over all of
them, which a forward pass over the word adds up.  Training repeats the same sum
(with a backward pass) to find how often each piece is expected in the labelled
texts, and takes these expectations as the new probabilities.
"""

from __future__ import annotations

import os
import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table, written

#: A run of letters, maybe with signs like \u00b2 among them; longer ones count as several words.
WORD = re.compile(r"[^\W\d_]{1,64}")
WORD_START = "▁"
UNDETERMINED = "und"
#: Texts that training reads for each language, about; all if there are fewer.
TRAINING_TEXTS = 500
TRAINING_ROUNDS = 2
#: Added to every piece's expected count.
SMOOTHING = 0.1
#: Words whose probabilities a task remembers, whose texts are scored together, and that are cut at once.
CACHED_WORDS, WORDS_TOGETHER, WORDS_AT_ONCE = 200_000, 50_000, 5_000
#: Stands for probabilities too small for a double.
LEAST = 1e-323


def words_of(text: str | None) -> list[str]:
    """The text's letter runs in lower case."""
    words = WORD.findall((text or "").lower())
    return [word for word in words if word.isalpha() or any(map(str.isalpha, word))]


def vocabulary(path: str) -> set[str]:
    """The pieces of a SentencePiece model that may occur in lower-case words."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i))
    return {p for p in pieces if p == WORD_START or re.fullmatch(WORD_START + r"?[^\W\d_]+", p) and p == p.lower()}


def sums_over_cuts(cuts: np.ndarray, chances: np.ndarray, words: int) -> np.ndarray:
    """For each word and length, the summed probability of all ways to cut its beginning of that length.

    ``cuts`` has a row (word, start, end, piece) for each piece that may occur,
    ``chances`` a row of probabilities for each of them.
    """
    sums = np.zeros((words, cuts[:, 2].max(initial=0) + 1, chances.shape[1]))
    sums[:, 0] = 1
    order = np.argsort(cuts[:, 1], kind="stable")
    starts = np.searchsorted(cuts[order, 1], np.arange(sums.shape[1] + 1))
    for start, (low, high) in enumerate(zip(starts[:-1], starts[1:])):
        here = order[low:high]
        word, end = cuts[here, 0], cuts[here, 2]
        # a word's pieces with one start have different ends, so no place is added to twice
        sums[word, end] += sums[word, start] * chances[here]
    return sums


class Model:
    """Piece probabilities: a row of ``table`` for each piece and one for other letters, a column for each language."""

    def __init__(self, languages: list[str], pieces: list[str], table: np.ndarray):
        self.languages, self.table = languages, table
        # a search tree: each beginning of a piece is a node, found by its parent and last letter
        starts = {piece[:i] for piece in pieces for i in range(len(piece) + 1)} | {""}
        nodes = {start: i for i, start in enumerate(sorted(starts))}
        steps = np.array([(-1, 0), *((nodes[start[:-1]] << 32 | ord(start[-1]), nodes[start]) for start in starts if start)])
        self.steps, self.targets = steps[np.argsort(steps[:, 0])].T.copy()
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in pieces]] = range(len(pieces))
        self.rows: dict[str, int] = {}
        self.logs = np.empty((0, len(languages)))

    def cuts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row (word, start, end, piece) for each piece that may occur in the words; the words' sizes."""
        sizes = np.array([len(word) for word in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        first, ends = (ends - sizes)[word], ends[word]
        at, node, length, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0, []
        while len(at):
            step = node << 32 | letters[at + length]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known, node, length = self.steps[place] == step, self.targets[place], length + 1
            piece = np.where(known, self.piece_at[node], -1)
            if length == 1:
                piece[piece < 0] = len(self.table) - 1
            here, start = piece >= 0, at - first[at]
            found.append(np.stack([word[at], start, start + length, piece], 1)[here])
            more = known & (at + length < ends[at])
            at, node = at[more], node[more]
        return np.concatenate(found or [np.zeros((0, 4), np.int64)]), sizes

    def probabilities(self, words: list[str]) -> np.ndarray:
        """Each word's probability in every language, over all ways to cut it."""
        cuts, sizes = self.cuts(words)
        return sums_over_cuts(cuts, self.table[cuts[:, 3]], len(words))[range(len(words)), sizes]

    def add_expected(self, counts: np.ndarray, words: list[str], languages: np.ndarray, times: np.ndarray) -> None:
        """Adds to ``counts``, shaped like the table, how often each piece is expected in words of given languages."""
        cuts, sizes = self.cuts(words)
        word, start, end, piece = cuts.T
        chances = self.table[piece, languages[word]][:, None]
        forward = sums_over_cuts(cuts, chances, len(words))[:, :, 0]
        mirrored = np.stack([word, sizes[word] - end, sizes[word] - start, piece], 1)
        backward = sums_over_cuts(mirrored, chances, len(words))[:, :, 0]
        whole = forward[word, sizes[word]]
        share = forward[word, start] * chances[:, 0] * backward[word, sizes[word] - end]
        share = np.divide(share, whole, out=np.zeros_like(share), where=whole > 0)
        np.add.at(counts, (piece, languages[word]), share * times[word])

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Each text's likeliest language and its posterior probability, all languages being equally likely before."""
        group, size = [], 0
        for text in texts:
            group.append(words_of(text))
            size += len(group[-1])
            if size >= WORDS_TOGETHER:
                yield from self._predict(group)
                group, size = [], 0
        yield from self._predict(group)

    def _predict(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        self._learn(set(chain.from_iterable(texts)))
        for words in texts:
            if not words or not self.languages:
                yield UNDETERMINED, 0.0
                continue
            rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            sums = sum(self.logs[rows[i:i + WORDS_TOGETHER]].sum(0) for i in range(0, len(rows), WORDS_TOGETHER))
            best = int(sums.argmax())
            yield self.languages[best], float(1 / np.exp(sums - sums[best]).sum())

    def _learn(self, words: set[str]) -> None:
        """Makes sure that the words' log probabilities are at hand; forgets others when there are too many."""
        new = words.difference(self.rows)
        if len(self.rows) + len(new) > len(self.logs):
            new, self.rows = words, {}
            self.logs = np.empty((max(CACHED_WORDS, len(new)), len(self.languages)))
        new = sorted(new, key=len)
        for i in range(0, len(new), WORDS_AT_ONCE):
            part, first = new[i:i + WORDS_AT_ONCE], len(self.rows)
            chances = self.probabilities([WORD_START + word for word in part])
            self.logs[first:first + len(part)] = np.log(np.maximum(chances, LEAST))
            self.rows.update(zip(part, range(first, first + len(part))))


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Model:
    return Model(*pickle.loads(model))


def train(texts: DataFrame, pieces: set[str], most: int = TRAINING_TEXTS, rounds: int = TRAINING_ROUNDS) -> bytes:
    """A model trained on rows of (text, lang), as bytes for ``identify_language``.

    About ``most`` texts of each language are read, chosen by a hash of the text;
    rows without a language or text are left out.
    """
    spark = texts.sparkSession
    texts = texts.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most / n)))) if sizes else None
    chosen = texts.where(F.expr("pmod(xxhash64(text), 1000000)") < share[F.col("lang")] * 1000000) if sizes else texts

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter((lang, word) for lang, text in zip(batch["lang"], batch["text"]) for word in words_of(text))
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "word", "n"])

    words = chosen.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    # few bytes but much work: one part for each core
    words = written(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language")
    words = words.repartition(spark.sparkContext.defaultParallelism)
    pieces = sorted(pieces)
    table = np.full((len(pieces) + 1, len(languages)), 1 / max(len(pieces), 1))
    for _ in range(rounds):
        packed = pickle.dumps((languages, pieces, table))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = _loaded(packed)
            counts, number = np.zeros(own.table.shape), {lang: i for i, lang in enumerate(own.languages)}
            for batch in batches:
                for i in range(0, len(batch), WORDS_AT_ONCE):
                    part = batch[i:i + WORDS_AT_ONCE]
                    own.add_expected(counts, (WORD_START + part["word"]).tolist(), part["lang"].map(number).to_numpy(np.int64),
                                     part["n"].to_numpy())
            piece, lang = counts.nonzero()
            yield pd.DataFrame({"lang": lang, "piece": piece, "n": counts[piece, lang]})

        # at most one row for each entry of the table
        found = words.mapInPandas(expect, "lang int, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        counts = np.full(table.shape, SMOOTHING)
        for row in found.collect():
            counts[row["piece"], row["lang"]] += row["n"]
        table = counts / counts.sum(axis=0)
    return pickle.dumps((languages, pieces, table))


def identify_language(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with lang_pred and score, the probability of the predicted language.

    The prediction depends on the text alone.  Texts that are NULL or have no
    letter get ``und`` and 0.  Input columns of these two names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(_loaded(model).predict(texts)), columns=["lang", "score"])

    docs = docs.drop("lang_pred", "score")
    # or else a later filter on the prediction would score every text a second time
    found = docs.withColumn("_language", predict.asNondeterministic()("text"))
    return found.select(*docs.columns, F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score"))


def vocabulary_file(folder: str | None = None) -> str:
    """The piece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> Column:
    """A fixed quarter of the documents, by doc_id, that training never reads."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()), vocabulary(vocabulary_file()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
