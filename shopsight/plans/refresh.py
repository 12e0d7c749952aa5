"""Zone promotion, order merges and the scheduled daily refresh.

Storage is organised in zones under one root: ``raw`` (extracts as
received), ``processed`` (exact copies), ``curated`` (typed tables, one
sibling folder each) and ``serving`` (the tables dashboards read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopsight.plans.recommendations import publish_recommendation_effectiveness
from shopsight.plans.segmentation import publish_segments
from shopsight.operators.latest import latest_rows
from shopsight.plans.supply_chain import CURATED_ORDERS_SQL, ORDER_KEYS, curate_inventory, curate_orders, publish_curated
from shopsight.sources.files import newest_complete, promote, read_extract_csv, write_extract_csv
from shopsight.sources.serving import ParquetServingTable, ServingTable
from shopsight.sources.tables import INVENTORY_RAW_SCHEMA, ORDERS_RAW_SCHEMA, TableSource
from shopsight.sources.workspace import run_folder

RAW_TABLES = ("orders_raw", "inventory_raw", "survey_responses")


def promote_table(raw: DataFrame, processed_path: str, fmt: str = "parquet") -> DataFrame:
    """Copies a raw table unchanged into the processed zone and returns the copy.

    The copy replaces any earlier one (a rerun leaves the same copy).  Every
    row, repeat, NULL and empty string is kept as is.
    """
    promote(raw, processed_path, fmt)
    return raw.sparkSession.read.schema(raw.schema).format(fmt).load(processed_path)


def run_zone_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_folder(spark, "zone_promotion")
    raw = TableSource(spark, source_dir).orders_raw()
    return promote_table(raw, os.path.join(root, "processed", "orders_raw"))


def merge_orders(curated: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Curated orders after merging a newly arrived extract.

    Every order id present in the new extract has all its earlier rows
    replaced by the extract's rows; other orders stay as they were.  The ids
    of the new extract are reduced to distinct values before the anti-join.
    """
    arrivals = curate_orders(new_raw)
    ids = arrivals.select("order_id").distinct()
    kept = curated.join(ids, "order_id", "left_anti")
    return kept.unionByName(arrivals)


def newest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Of several later extracts, each order's rows in the last extract that has it, without ``received_at``.

    Merging these once leaves what merging the extracts one after another would.
    Rows without a key are no orders and replace none.
    """
    return (latest_rows(arrivals.dropna(subset=list(ORDER_KEYS)), "order_id", "received_at")
            .drop("received_at"))


def newest_orders(spark: SparkSession, curated_root: str) -> str:
    """The folder of the merge that was committed last, or the curated orders if there was none."""
    return newest_complete(spark, os.path.join(curated_root, "orders_v=*")) or os.path.join(curated_root, "orders")


def publish_merged_orders(spark: SparkSession, curated_root: str, new_raw: DataFrame,
                          version: str) -> str:
    """Merges ``new_raw`` into the newest curated orders and writes a new version folder.

    A table cannot be overwritten while it is being read, so each merge
    writes ``orders_v=<version>`` and readers move to it once it is complete.
    """
    merged = merge_orders(spark.read.parquet(newest_orders(spark, curated_root)), new_raw)
    path = os.path.join(curated_root, f"orders_v={version}")
    merged.write.mode("overwrite").parquet(path)
    return path


def run_orders_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curates ``orders_raw``, merges all ``orders_arrivals`` into it and returns the merged table."""
    source = TableSource(spark, source_dir)
    curated_root = os.path.join(run_folder(spark, "orders_upsert_merge"), "curated")
    publish_curated(curate_orders(source.orders_raw()), curated_root, "orders")
    return spark.read.parquet(publish_merged_orders(spark, curated_root, newest_arrivals(source.orders_arrivals()), "1"))


def curate_csv_extracts(spark: SparkSession, extracts: str, curated_root: str) -> str:
    """Replaces the curated orders and inventory with those of the CSV extracts; returns the orders' folder.

    ``extracts`` holds ``orders_raw.csv`` and ``inventory_raw.csv``, each a file or a folder of files.
    """
    orders = read_extract_csv(spark, os.path.join(extracts, "orders_raw.csv"), ORDERS_RAW_SCHEMA)
    inventory = read_extract_csv(spark, os.path.join(extracts, "inventory_raw.csv"), INVENTORY_RAW_SCHEMA)
    publish_curated(curate_inventory(inventory), curated_root, "inventory")
    return publish_curated(curate_orders(orders), curated_root, "orders")


def run_curate_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes both raw tables as CSV extracts, curates these and returns the curated orders."""
    source, root = TableSource(spark, source_dir), run_folder(spark, "curate_csv_extracts")
    for name in ("orders_raw", "inventory_raw"):
        write_extract_csv(source.read(name), os.path.join(root, "raw", f"{name}.csv"))
    return spark.read.parquet(curate_csv_extracts(spark, os.path.join(root, "raw"), os.path.join(root, "curated")))


def daily_batch_refresh(spark: SparkSession, raw_root: str, zone_root: str,
                        serving: dict[str, ServingTable] | None = None) -> DataFrame:
    """Promotes the raw extracts, curates, recomputes metrics and segments, replaces serving tables.

    ``raw_root`` holds ``orders_raw``, ``inventory_raw`` and
    ``survey_responses`` Parquet tables.  Returns one row per written table
    with its location and row count.
    """
    src = TableSource(spark, raw_root)
    serving = serving or {
        name: ParquetServingTable(os.path.join(zone_root, "serving", name))
        for name in ("supply_chain", "inventory", "recommendation_effectiveness", "customer_segments")}
    processed = {}
    for name in RAW_TABLES:
        processed[name] = promote_table(src.read(name), os.path.join(zone_root, "processed", name))
    curated_root = os.path.join(zone_root, "curated")
    written = []
    orders = publish_curated(curate_orders(processed["orders_raw"]), curated_root, "orders",
                             serving["supply_chain"])
    written += [("curated/orders", orders), ("serving/supply_chain", None)]
    inventory = publish_curated(curate_inventory(processed["inventory_raw"]), curated_root, "inventory",
                                serving["inventory"])
    written += [("curated/inventory", inventory), ("serving/inventory", None)]
    publish_recommendation_effectiveness(processed["survey_responses"],
                                         serving["recommendation_effectiveness"])
    written.append(("serving/recommendation_effectiveness", None))
    publish_segments(processed["survey_responses"], os.path.join(curated_root, "segments"),
                     serving["customer_segments"])
    written.append(("serving/customer_segments", None))
    lookup = {"serving/supply_chain": "supply_chain", "serving/inventory": "inventory",
              "serving/recommendation_effectiveness": "recommendation_effectiveness",
              "serving/customer_segments": "customer_segments"}
    rows = []
    for table, path in written:
        df = spark.read.parquet(path) if path else serving[lookup[table]].read(spark)
        rows.append((table, df.count()))
    for name in RAW_TABLES:
        rows.append((f"processed/{name}", processed[name].count()))
    return spark.createDataFrame(rows, "table string, rows bigint")


def run_daily_batch_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_batch_refresh(spark, source_dir, run_folder(spark, "daily_batch_refresh"))



# ---------------------------------------------------------------- reference SQL (DuckDB)

ZONE_PROMOTION_SQL = "SELECT * FROM orders_raw"

CSV_EXTRACT_ORDERS_SQL = "WITH orders_raw AS (SELECT " + ", ".join(
    f"nullif({name}, '') AS {name}" for name in ORDERS_RAW_SCHEMA.names) + f""" FROM orders_raw)
SELECT * FROM ({CURATED_ORDERS_SQL})"""

_ARRIVED = CURATED_ORDERS_SQL.replace("FROM orders_raw", "FROM arrived")
MERGED_ORDERS_SQL = f"""WITH keyed AS (SELECT * FROM orders_arrivals
    WHERE order_id IS NOT NULL AND warehouse IS NOT NULL AND region IS NOT NULL),
  arrived AS (SELECT * EXCLUDE (received_at) FROM keyed
    WHERE (order_id, received_at) IN (SELECT order_id, max(received_at) FROM keyed GROUP BY 1))
SELECT * FROM ({CURATED_ORDERS_SQL}) WHERE order_id NOT IN (SELECT order_id FROM keyed)
UNION ALL SELECT * FROM ({_ARRIVED})"""
