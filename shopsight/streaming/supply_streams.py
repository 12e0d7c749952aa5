"""Streaming curation of orders and upserts of inventory snapshots.

The ``run_*`` functions stream a folder to its end.  Their ``files_per_batch``
is how many files one micro-batch reads at most, ``None`` for all that have
landed; it bounds the work between two commits and leaves the results as they are.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.operators.latest import latest_per_key
from shopsight.sources.broker import stream_location
from shopsight.plans.inventory_reports import CURRENT_COLUMNS, INVENTORY_CURRENT_SQL
from shopsight.plans.supply_chain import CURATED_ORDERS_SQL, curate_inventory, curate_orders
from shopsight.sources.tables import INVENTORY_RAW_SCHEMA, ORDERS_RAW_SCHEMA, TableSource
from shopsight.sources.workspace import run_folder
from shopsight.streaming.runner import run_to_end

# Files per micro-batch, unless the caller says otherwise.
CATCH_UP_FILES_PER_BATCH = 100


def read_raw_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """New raw extract files in ``path`` as a stream, every column as text."""
    path, extra = stream_location(spark, path)
    reader = spark.readStream.schema(schema).format(fmt).options(**extra)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)


def start_orders_stream_curate(raw_stream: DataFrame, curated_path: str, checkpoint: str,
                               available_now: bool = False) -> StreamingQuery:
    """Curates each new orders file and appends the rows to the curated Parquet folder.

    The file source records which files each micro-batch read and the file
    sink records which batches it committed, so a restart neither skips nor
    repeats a file.
    """
    writer = (curate_orders(raw_stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(curated_path)


def run_orders_stream_curate(spark: SparkSession, source_dir: str,
                             files_per_batch: int | None = CATCH_UP_FILES_PER_BATCH) -> DataFrame:
    root = run_folder(spark, "orders_stream_curate")
    path = os.path.join(root, "curated", "orders")
    raw = read_raw_stream(spark, TableSource(spark, source_dir).path("orders_raw"), ORDERS_RAW_SCHEMA,
                          files_per_batch=files_per_batch)
    run_to_end([start_orders_stream_curate(raw, path, os.path.join(root, "checkpoints", "orders"),
                                           available_now=True)])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- inventory upserts

STATE_BUCKETS = 64
MANIFEST = "_manifest"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _bucket_versions(spark: SparkSession, root: str, below: int | None = None) -> dict[str, int]:
    """Bucket -> batch that wrote it last, from the newest manifest (before batch ``below`` when given)."""
    folder, fs = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = (int(name[2:]) for name in names if name.startswith("v="))
    for version in sorted((v for v in versions if below is None or v < below), reverse=True):
        manifest, _ = _fs(spark, os.path.join(root, f"v={version}", MANIFEST))
        if fs.exists(manifest):  # a batch that was cut off has none
            stream = fs.open(manifest)
            try:
                return json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()
    return {}


def _commit_versions(spark: SparkSession, root: str, batch_id: int, versions: dict[str, int]) -> None:
    """Writes the manifest of a batch under another name first, so that readers never see a part of it."""
    manifest, fs = _fs(spark, os.path.join(root, f"v={batch_id}", MANIFEST))
    draft = manifest.suffix(".draft")
    out = fs.create(draft, True)
    out.writeBytes(json.dumps(versions))
    out.close()
    if not fs.rename(draft, manifest):
        raise OSError(f"could not write {manifest}")


def _bucket_paths(root: str, versions: dict[str, int]) -> list[str]:
    return [os.path.join(root, f"v={version}", f"bucket={bucket}") for bucket, version in versions.items()]


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("inventory_id"), F.lit(buckets)).cast("int"))


def read_current_inventory(spark: SparkSession, state_root: str) -> DataFrame:
    """The current-state table kept by :func:`upsert_writer`."""
    paths = _bucket_paths(state_root, _bucket_versions(spark, state_root))
    schema = curate_inventory(spark.createDataFrame([], INVENTORY_RAW_SCHEMA),
                              with_snapshot_time=True).schema
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*CURRENT_COLUMNS)


def merge_snapshots(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current-state rows after applying a batch of curated snapshots.

    A snapshot replaces its item's stored rows only when it is newer; rows at
    the same time are all kept; older rows never overwrite.  The result does
    not depend on how snapshots were split into batches.
    """
    candidates = batch if current is None else current.unionByName(batch)
    return latest_per_key(candidates, "inventory_id", "snapshot_time")


def upsert_writer(state_root: str, buckets: int = STATE_BUCKETS):
    """``foreachBatch`` callback merging each micro-batch into a bucketed, versioned state table.

    Items are hashed into ``buckets``.  Batch ``n`` merges its snapshots with
    the current rows of only the buckets it touches and writes those buckets
    to ``v=n/bucket=<b>``; untouched buckets are neither read nor rewritten,
    so a batch costs in proportion to its own size and the state of its
    buckets (choose ``buckets`` so a bucket's state is small).  A replayed
    batch rewrites the same version from the same earlier versions, so a
    restart neither loses nor double-applies a batch.  Each batch ends with a
    manifest that names every bucket's newest version; readers and the next batch
    go by the newest manifest, however many old versions there are.
    """
    def write(batch_raw: DataFrame, batch_id: int) -> None:
        spark = batch_raw.sparkSession
        batch = _with_bucket(curate_inventory(batch_raw, with_snapshot_time=True)
                             .select(*CURRENT_COLUMNS), buckets).persist()
        try:
            # snapshots without a time never become current, so they leave no bucket behind
            timed = batch.where("inventory_id is not null and snapshot_time is not null")
            touched = {str(r[0]) for r in timed.select("bucket").distinct().collect()}
            if not touched:
                return
            versions = _bucket_versions(spark, state_root, below=batch_id)
            paths = _bucket_paths(state_root, {b: v for b, v in versions.items() if b in touched})
            current = (spark.read.schema(batch.drop("bucket").schema).parquet(*paths)
                       if paths else None)
            merged = merge_snapshots(current, batch.drop("bucket"))
            (_with_bucket(merged, buckets).write.mode("overwrite").partitionBy("bucket")
             .parquet(os.path.join(state_root, f"v={batch_id}")))
            _commit_versions(spark, state_root, batch_id, versions | dict.fromkeys(touched, batch_id))
        finally:
            batch.unpersist()
    return write


def start_inventory_stream_upsert(raw_stream: DataFrame, state_root: str, checkpoint: str,
                                  available_now: bool = False,
                                  buckets: int = STATE_BUCKETS) -> StreamingQuery:
    """Upserts each micro-batch of raw snapshots into the current-state table."""
    writer = (raw_stream.writeStream.foreachBatch(upsert_writer(state_root, buckets))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_inventory_stream_upsert(spark: SparkSession, source_dir: str,
                                files_per_batch: int | None = CATCH_UP_FILES_PER_BATCH) -> DataFrame:
    root = run_folder(spark, "inventory_stream_upsert")
    state = os.path.join(root, "current", "inventory")
    raw = read_raw_stream(spark, TableSource(spark, source_dir).path("inventory_raw"),
                          INVENTORY_RAW_SCHEMA, files_per_batch=files_per_batch)
    run_to_end([start_inventory_stream_upsert(raw, state, os.path.join(root, "checkpoints", "upsert"),
                                              available_now=True)])
    return read_current_inventory(spark, state)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Once every file is consumed the streamed tables equal the batch results.
ORDERS_STREAM_CURATE_SQL = CURATED_ORDERS_SQL
INVENTORY_STREAM_UPSERT_SQL = INVENTORY_CURRENT_SQL
