"""Near-duplicate documents, found with HyperMinHash sketches.

Each document becomes its set of word shingles.  The sketch deals the shingles'
hashes over 128 buckets and keeps, for the smallest hash of each bucket, its
count of leading zeros (6 bits) and the next 10 bits.  Empty buckets borrow from
full ones, so short texts are compared as fairly as long ones.  Documents that
agree in all four registers of any of 32 bands are candidates; the share of equal
registers, less chance collisions, estimates their similarity; those that may
reach the threshold are compared on their full sets.

Exact copies are first merged into classes, and only classes are compared.  In
each band bucket every class meets the bucket's most popular member, which joins
nearly all of a large group of copies at one pair per member.  Buckets that still
hold several groups are then compared in blocks of bounded size: first by their
registers, and those with a likely partner in another group by their full sets.
Only links that join groups are reported.  So no bucket is capped and no pair of a
bucket goes unchecked unless its two sides are already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import few_texts, read_table, written
from shopsight.llm.words import byte_class, text_slices, words_of

#: Words are runs of anything but spaces, tabs and line breaks.
WORD_BYTES = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
BUCKETS = 128
BAND = 4
ZERO_BITS, MANTISSA_BITS = 6, 10
#: How often two different minima share a register, for sets of similar size.
CHANCE = 0.18 / 2 ** MANTISSA_BITS
#: An estimate from 128 registers lies this far below the truth less than once in 10^7 pairs.
ESTIMATE_MARGIN = 0.2
#: Members in one block of a bucket.
BLOCK_MEMBERS = 400


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle."""
    for _, data, offsets in text_slices(texts):
        found = words_of(data, offsets, WORD_BYTES)
        grams = found.grams(words)
        for start, end in zip(found.first[:-1], found.first[1:]):
            if end - start >= words:
                yield np.unique(grams[start:end - words + 1])
            elif end > start:
                whole = type(found)(found.hashes[start:end], found.first[:0])
                yield whole.grams(end - start)
            else:
                yield grams[:0]


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set, the same for equal sets; None for the empty set."""
    if not len(shingles):
        return None
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 128 16-bit registers for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets)
    place = np.repeat(np.arange(len(sets)) * BUCKETS, sizes) + (hashes % BUCKETS).astype(np.int64)
    value = (hashes >> np.uint64(7)) << np.uint64(7)
    least = np.full(len(sets) * BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, place, value)
    full = np.bincount(place, minlength=len(least)).astype(bool).reshape(len(sets), BUCKETS)
    least = least.reshape(len(sets), BUCKETS)
    zeros = np.clip(63 - np.floor(np.log2(np.maximum(least, 1).astype(np.float64))), 0, 2 ** ZERO_BITS - 1)
    zeros = zeros.astype(np.uint64)
    mantissa = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    packed = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    rng = np.random.default_rng(7)
    row, empty = np.nonzero(~full)
    while len(row):
        lender = rng.permutation(BUCKETS)[empty]
        lends = full[row, lender]
        packed[row[lends], empty[lends]] = packed[row[lends], lender[lends]]
        row, empty = row[~lends], empty[~lends]
    return packed


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            sets = list(shingle_sets(batch["text"], words))
            kept = [s for s in sets if len(s)]
            bands = iter(registers(kept).view(np.int64).tolist() if kept else [])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "bands"])
    return sketch


def _full_sets(words: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            sets = [s for s in shingle_sets(batch["text"], words) if len(s)]
            yield pa.RecordBatch.from_arrays([
                pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])
    return full


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Every round takes the smallest label among the neighbours and then follows
    that label's own label, so chains shrink by half a round.  It ends when no
    label changes.
    """
    edges = written(links.union(links.select("b", "a")).distinct(), "components")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = written(labels.withColumn("component", F.least("node", "component")), "components")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                F.least("component", "near").alias("through"))
        jump = labels.select(F.col("node").alias("through"), "component")
        step = written(step.join(jump, "through").select("node", "before", "component"), "components")
        labels = step.select("node", "component")
        if step.where("component <> before").isEmpty():
            return labels


def _likely(least: float):
    """For one pair of blocks, the members that may link with one of another group.

    Several bands can bring the same two members together; only the first of them
    compares the two.
    """
    def likely(block: pd.DataFrame) -> pd.DataFrame:
        bands = np.stack(block["bands"].to_numpy())
        lanes, band = bands.view(np.uint16), int(block["key"].iloc[0]) % bands.shape[1]
        group, own = block["component"].to_numpy(), block["own"].to_numpy()
        found = np.zeros(len(block), bool)
        rows, others = (np.flatnonzero(own == block[side].iloc[0]) for side in ("i", "j"))
        for row in rows:
            near = others[group[others] != group[row]]
            near = near[(bands[near, band] == bands[row, band]) & ~(bands[near, :band] == bands[row, :band]).any(1)]
            near = near[(lanes[near] == lanes[row]).sum(1) >= least * BUCKETS]
            found[near] = True
            found[row] |= len(near) > 0
        return block.loc[found, ["key", "i", "j", "node", "component"]]
    return likely


def _block_links(similarity: float):
    percent = round(similarity * 100)

    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Links between groups in one block of a bucket; each joins two groups not joined before."""
        block = block.drop_duplicates("node")
        sizes = block["shingles"].map(len).to_numpy()
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        codes = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)[1]
        nodes, group = block["node"].to_numpy(), pd.factorize(block["component"])[0]
        marked = np.zeros(codes.max() + 1, bool)
        found = []
        largest = np.bincount(group).argmax()
        for i in np.flatnonzero(group != largest):
            own = codes[starts[i]:starts[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[own] = False
            near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
            for j in near:
                if group[j] != group[i]:
                    found.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _equal_registers(a: str, b: str):
    """How many of the 128 registers agree, four to a number."""
    lanes = " + ".join(f"if((x & {0xFFFF << 16 * i if i < 3 else -(1 << 48)}L) = 0, 1, 0)" for i in range(4))
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, x) -> n + {lanes})")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``similarity`` (a whole percentage) are linked; ``component_id`` is the smallest doc_id that links
    reach, and ``kept`` marks the document that bears it.  NULL or wordless texts
    have no shingles, link with nothing and keep their own id.  Repeated rows are
    equal texts, so they share a component; rows without doc_id take part, get
    the smallest known doc_id of their component and are kept only if there is none.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = written(docs.mapInArrow(_sketches(words), "doc_id long, n_shingles long, node long, bands array<long>"),
                   "near-duplicates")
    classes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    banded = written(classes, "near-duplicates")
    components_of = _linked(docs, banded, words, similarity)
    named = (banded.select("node", F.col("doc_id").alias("least_id")).join(components_of, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    # only components of several classes need the second look
    several = named.where("component <> node").select("component").distinct()
    merged = named.join(several, "component", "left_semi").join(least, "component").select("node", "component_id")
    ids = (banded.select("node", "doc_id").join(merged, "node", "left")
           .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (rows.drop("bands").join(ids, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id"))
                        .otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.expr("component_id is null or doc_id <=> component_id").alias("kept")))


def _linked(docs: DataFrame, classes: DataFrame, words: int, similarity: float) -> DataFrame:
    """(node, component) of every class that is linked to another one."""
    # a bucket's key ends with the number of its band; both looks at the entries share one exchange
    keys = F.transform("bands", lambda key, band: F.shiftleft(F.xxhash64(key), 5).bitwiseOR(band.cast("long")))
    entries = classes.select("node", F.explode(keys).alias("key")).repartition("key")
    sizes = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = written(entries.join(sizes, "key"), "near-duplicates")
    popular = members.groupBy("node").agg(F.sum("size").alias("popularity"))
    shared = written(classes.join(popular, "node"), "near-duplicates")
    hubs = (members.join(shared.select("node", "popularity"), "node").groupBy("key")
            .agg(F.max(F.struct("popularity", "node"))["node"].alias("hub")))
    members = written(members.join(hubs, "key").where("node <> hub"), "near-duplicates")

    def sets_of(nodes: DataFrame) -> DataFrame:
        """(node, shingles) of at least these classes, from one document of each; repeated documents repeat them."""
        ids = nodes.join(shared, "node").select(F.col("doc_id").alias("id")).distinct()
        texts = docs.join(ids, docs.doc_id.eqNullSafe(F.col("id")), "left_semi")
        return written(texts.mapInArrow(_full_sets(words), "node long, shingles array<long>"), "near-duplicates")

    least = (similarity - ESTIMATE_MARGIN) * (1 - CHANCE) + CHANCE
    bands = shared.select("node", "bands")
    pairs = members.select("node", "hub").distinct()
    pairs = (pairs.join(bands, "node")
             .join(bands.select(F.col("node").alias("hub"), F.col("bands").alias("hub_bands")), "hub")
             .where(_equal_registers("bands", "hub_bands") >= least * BUCKETS).select("node", "hub"))
    pairs = written(pairs, "near-duplicates")
    sets = sets_of(pairs.select("node").union(pairs.select("hub")).distinct())
    percent = round(similarity * 100)
    links = (pairs.join(sets, "node")
             .join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("others")), "hub")
             .withColumn("shared", F.size(F.array_intersect("shingles", "others")))
             .where(F.expr(f"100 * shared >= {percent} * (size(shingles) + size(others) - shared)"))
             .select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = written(links, "near-duplicates")
    groups = components(links)

    # every member has met its bucket's hub; what is left are buckets whose others are in several groups
    others = (members.join(groups, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    mixed = (others.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
             .where("low <> high").drop("low", "high"))
    # a row of block i goes to the pairs of blocks (i, 0) ... (i, last), each pair named by its lower block first
    blocks = (others.join(mixed, "key").join(bands, "node")
              .withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)")))
              .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "node", "component", "bands"))
    likely = blocks.groupBy("key", "i", "j").applyInPandas(_likely(least), "key long, i long, j long, node long, component long")
    likely = written(likely, "near-duplicates")
    more = (likely.join(sets_of(likely.select("node").distinct()), "node")
            .groupBy("key", "i", "j").applyInPandas(_block_links(similarity), "a long, b long"))
    more = written(more, "near-duplicates")
    return groups if more.isEmpty() else components(links.union(more))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``documents`` by two-word shingles and a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2)
