"""Deals documents into shards of nearly equal size with a histogram sort.

Documents are ordered by a hash of their text, so copies lie side by side, and
then by a hash of the row.  The bytes below candidate boundaries are counted over
all partitions; only the ranges that hold a wanted boundary are divided further
and counted again, until each boundary is close enough.  Then every row moves
once, straight to its shard.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table, written

SHARDS = 40
#: How far a boundary may lie from its place, as a share of a shard.
TOLERANCE = 0.001
KEY_BITS, FIRST_BITS, NEXT_BITS = 62, 12, 6


def _counts(rows: DataFrame, shift: int) -> list[Row]:
    """Bytes and rows of each range of 2^shift keys."""
    return rows.groupBy(F.shiftright("key", shift).alias("range")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")).collect()


def shard_boundaries(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which a new shard begins, so that each holds about the same sum of ``size``.

    ``key`` is a whole number of 62 bits.  After the first 4,096 ranges, a round
    returns at most 64 counts for each boundary.
    """
    step, shift = KEY_BITS, KEY_BITS - FIRST_BITS
    counts = _counts(rows, shift)
    total = sum(row["size"] for row in counts)
    open_ = {j: (0, 0) for j in range(1, shards)} if counts else {}  # the range to look in, and the bytes below it
    found: dict[int, int] = {}
    while open_:
        ranges: dict[int, list[Row]] = defaultdict(list)
        for row in sorted(counts):
            ranges[row["range"] >> step].append(row)
        narrower: dict[int, tuple[int, int]] = {}
        for j, (parent, below) in open_.items():
            target = total * j / shards
            for row in ranges[parent]:
                if below + row["size"] > target:
                    break
                below += row["size"]
            if row["size"] <= tolerance * total / shards or row["rows"] == 1 or not shift:
                found[j] = (row["range"] + (2 * (target - below) > row["size"])) << shift
            else:
                narrower[j] = row["range"], below
        open_ = narrower
        if open_:
            near = rows.where(F.shiftright("key", shift).isin([number for number, _ in open_.values()]))
            step = min(NEXT_BITS, shift)
            shift -= step
            counts = _counts(near, shift)
    return [found[j] for j in sorted(found)]


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes and 16 for the row; NULL counts as an empty
    text.  Shards differ by little more than their largest document.  Equal texts
    get neighbouring slots, and only a group that a boundary falls into is split.
    Repeated rows and rows without doc_id are placed like any others; further
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 31)
         + F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.monotonically_increasing_id()), 33)).alias("key"))
    rows = written(rows, "shards")
    passed = [F.when(F.col("key") >= boundary, 1).otherwise(0) for boundary in shard_boundaries(rows, shards)]
    placed = rows.withColumn("shard", sum(passed, F.lit(0)))
    slots = Window.partitionBy("shard").orderBy("key", "doc_id")
    return placed.withColumn("slot", (F.row_number().over(slots) - 1).cast("long")).drop("key")


def run_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal bytes."""
    placed = balanced_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
