"""Exact nearest vectors by inner product, with a bit-sliced index.

Components are rounded down to whole 256ths.  A block of vectors is stored as
bitmaps: one for each bit of each component, with one bit per vector.  A query's
scores for the whole block come from adding these bitmaps: each set bit of a
query component adds that component's slices, and three bitmaps of equal weight
become a sum and a carry until one is left for each bit of the score.  The best
rows are then picked from the highest bit downward.  Rows that still tie at the
boundary have equal scores and are taken in the order of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table, written

#: Vectors in one index block, and queries that meet it in one task.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 256
RESULT = "query_id long, vec_id long, score long"


def bitmap(bits: np.ndarray) -> np.ndarray:
    """One bit per row, 64 to a number."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def rows_in(bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    """Bitmaps of a block of whole-number vectors, whose rows are in the order of their ids."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.all = bitmap(np.ones(len(vectors), bool))
        self.slices: list[list[np.ndarray]] = []
        self.inverse: list[list[np.ndarray]] = []
        for column in (vectors - vectors.min(axis=0)).T:
            bits = int(column.max()).bit_length()
            own = [bitmap(column >> b & 1) for b in range(bits)]
            self.slices.append(own)
            self.inverse.append([self.all & ~x for x in own])

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """The bits of every row's score, lowest first; scores are shifted by a constant to start at 0 or more."""
        weights: list[list[np.ndarray]] = [[]]
        for factor, plus, minus in zip(query.tolist(), self.slices, self.inverse):
            slices, factor = (plus, factor) if factor >= 0 else (minus, -factor)
            for shift in range(factor.bit_length()):
                if factor >> shift & 1:
                    weights += [[] for _ in range(shift + len(slices) - len(weights))]
                    for b, x in enumerate(slices):
                        weights[shift + b].append(x)
        out = []
        for i, own in enumerate(weights):  # grows while carries do
            while len(own) > 1:
                a, b = own.pop(), own.pop()
                either = a ^ b
                carry = a & b
                if own:
                    c = own.pop()
                    carry |= either & c
                    either = either ^ c
                own.insert(0, either)
                if i + 1 == len(weights):
                    weights.append([])
                weights[i + 1].append(carry)
            out.append(own[0] if own else np.zeros_like(self.all))
        return out

    def top(self, query: np.ndarray, k: int, among: np.ndarray) -> np.ndarray:
        """The ``k`` rows of the bitmap ``among`` with the highest scores; ties go to earlier rows."""
        sure, open_ = np.zeros_like(among), among
        for bits in reversed(self.score_slices(query)):
            higher = open_ & bits
            count = int(np.bitwise_count(sure | higher).sum())
            if count > k:
                open_ = higher
            else:
                sure, open_ = sure | higher, open_ & ~bits
            if count == k:
                return rows_in(sure)
        found = rows_in(sure)
        return np.concatenate([found, rows_in(open_)[:k - len(found)]])


def _search(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="int64")
        vectors = vectors.sort_values("vec_id", kind="stable")
        ids, width = vectors["vec_id"].to_numpy(), max(map(len, [*vectors["parts"], *queries["parts"]]))
        square = lambda rows: np.stack([np.pad(x, (0, width - len(x))) for x in rows]).astype(np.int64)
        index, found = BitSlicedIndex(square(vectors["parts"])), []
        for query_id, query in zip(queries["query_id"], square(queries["parts"])):
            among, own, best, missing = index.all.copy(), np.array([query_id]), np.zeros(0, np.int64), k
            while missing:  # an id with several vectors may take several of the best rows
                for start, end in zip(np.searchsorted(ids, own), np.searchsorted(ids, own, "right")):
                    rows = np.arange(start, end, dtype=np.uint64)
                    np.bitwise_and.at(among, rows >> 6, ~(np.uint64(1) << (rows & 63)))
                rows = index.top(query, missing, among)
                if not len(rows):
                    break
                own = np.unique(ids[rows])
                best, missing = np.concatenate([best, rows]), missing - len(own)
            found.append(np.column_stack([np.full(len(best), query_id), ids[best], index.vectors[best] @ query]))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])
    return search


def whole_parts(vector: str) -> Column:
    """Each component times 256, rounded down."""
    return F.expr(f"transform({vector}, x -> floor(256 * cast(x as double)))")


def usable(vector: str) -> Column:
    """Whether the vector is there and holds finite numbers only."""
    return F.expr(f"{vector} is not null and not exists({vector}, x -> x is null or isnan(x)"
                  " or abs(x) = float('infinity'))")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows of ``vectors`` for each of ``queries``.

    Both hold vec_id and embedding.  A query never finds rows with its own id;
    ties go to the smaller vec_id; fewer than ``k`` rows come back if there are no
    more.  Vectors that are NULL or hold a NULL or non-finite component, and rows
    without an id, take no part.  Exact repeats count once; if an id comes with
    several vectors, each takes part and the id keeps its best score.  Shorter
    vectors are filled up with zeros.
    """
    ready = [df.where(usable("embedding") & F.col("vec_id").isNotNull())
             .select(F.col("vec_id").cast("long"), whole_parts("embedding").alias("parts")).distinct()
             for df in (vectors, queries)]
    rows, asked = (written(df, "nearest-vectors") for df in ready)
    blocks, chunks = rows.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    place = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts))
    rows = rows.withColumn("block", place("vec_id", blocks)).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<long>")))
    asked = asked.withColumnRenamed("vec_id", "query_id").withColumn("chunk", place("query_id", chunks)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = rows.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk")).applyInPandas(_search(k), RESULT)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
