"""Curation of the supply-chain extracts: orders and inventory.

Both jobs are a single narrow projection plus one filter over the raw text
columns - no shuffle - so they scale linearly with the extract and run inside
one whole-stage-codegen stage per scan.  Rules shared by both:

* the key check runs before any trimming, so spaces-only keys survive as text;
* numbers are read leniently (``4.0``, `` 7 ``, ``1e2``) and truncated toward
  zero; unreadable values are NULL and then filled with 0 before the flags are
  derived, so an unknown delivery time counts as on time;
* repeats and contradictory rows are kept: curation cleans, it does not judge.

Quarantine and quality-report jobs sit beside the curation and reuse its
readers, so "unreadable" always means exactly what the curation drops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.parsing import (leading_date, normalize_code, to_double, to_int,
                                         trim_spaces, utc_timestamp)
from shopsight.functions.scores import delivery_status, reorder_flag
from shopsight.plans import sql_text as S
from shopsight.sources.files import write_parquet
from shopsight.sources.serving import ParquetServingTable, ServingTable
from shopsight.sources.tables import INVENTORY_COLUMNS, ORDERS_COLUMNS, TableSource
from shopsight.sources.workspace import run_folder

ORDER_KEYS = ("order_id", "warehouse", "region")
INVENTORY_KEYS = ("inventory_id", "warehouse", "product")
DELAY_LIMIT_DAYS = 5

CURATED_ORDER_COLUMNS = ("order_id", "warehouse", "region", "product", "order_qty", "order_date",
                         "delivery_date", "delivery_time_days", "status", "delivery_status")
CURATED_INVENTORY_COLUMNS = ("inventory_id", "warehouse", "product", "stock_level", "reorder_level",
                             "supplier", "last_updated", "transport_cost", "reorder_flag")


def _keys_present(keys) -> F.Column:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return cond


def curate_orders(raw: DataFrame, delay_days: int = DELAY_LIMIT_DAYS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned orders with a ``delivery_status`` flag.

    Keeps rows whose order id, warehouse and region are present; fills unknown
    quantities and day counts with 0; ``Delayed`` when more than
    ``delay_days`` days, else ``On-Time``.  ``carry`` names further input
    columns to pass through unchanged.
    """
    qty = F.coalesce(to_int("order_qty"), F.lit(0))
    days = F.coalesce(to_int("delivery_time_days"), F.lit(0))
    return raw.where(_keys_present(ORDER_KEYS)).select(
        F.col("order_id"),
        trim_spaces("warehouse").alias("warehouse"),
        normalize_code("region").alias("region"),
        trim_spaces("product").alias("product"),
        qty.alias("order_qty"),
        leading_date("order_date").alias("order_date"),
        leading_date("delivery_date").alias("delivery_date"),
        days.alias("delivery_time_days"),
        normalize_code("status").alias("status"),
        delivery_status(days, delay_days).alias("delivery_status"),
        *carry,
    )


def curate_inventory(raw: DataFrame, with_snapshot_time: bool = False,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned inventory snapshots with a ``reorder_flag``.

    Keeps rows whose item id, warehouse and product are present; fills unknown
    stock and reorder levels with 0 and unknown or NaN costs with 0.0; ``Yes``
    when stock is strictly below the reorder level.  With
    ``with_snapshot_time`` the raw ``last_updated`` text is also read as a UTC
    instant (``snapshot_time``) to order snapshots of an item.  ``carry``
    names further input columns to pass through unchanged.
    """
    stock = F.coalesce(to_int("stock_level"), F.lit(0))
    level = F.coalesce(to_int("reorder_level"), F.lit(0))
    cost = to_double("transport_cost", allow_special=True)
    cost = F.when(cost.isNull() | F.isnan(cost), F.lit(0.0)).otherwise(cost)
    cols = [
        F.col("inventory_id"),
        trim_spaces("warehouse").alias("warehouse"),
        trim_spaces("product").alias("product"),
        stock.alias("stock_level"),
        level.alias("reorder_level"),
        normalize_code("supplier").alias("supplier"),
        leading_date("last_updated").alias("last_updated"),
        cost.alias("transport_cost"),
        reorder_flag(stock, level).alias("reorder_flag"),
    ]
    if with_snapshot_time:
        cols.append(utc_timestamp("last_updated").alias("snapshot_time"))
    cols += [F.col(c) for c in carry]
    return raw.where(_keys_present(INVENTORY_KEYS)).select(*cols)


# ---------------------------------------------------------------- publishing

def publish_curated(curated: DataFrame, curated_root: str, table: str,
                    serving: ServingTable | None = None) -> str:
    """Replaces ``<curated_root>/<table>`` and, when given, the serving table.

    Each table has its own sibling folder, so replacing one never removes
    another.  The serving table is filled from the written Parquet, so the
    curation runs once for both outputs.
    """
    path = os.path.join(curated_root, table)
    write_parquet(curated, path)
    if serving is not None:
        serving.replace(curated.sparkSession.read.parquet(path))
    return path


def run_curate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curates ``orders_raw`` of a table folder and publishes it; returns the curated table."""
    root = run_folder(spark, "curate_orders")
    curated = curate_orders(TableSource(spark, source_dir).orders_raw())
    path = publish_curated(curated, os.path.join(root, "curated"), "orders",
                           ParquetServingTable(os.path.join(root, "serving", "supply_chain")))
    return spark.read.parquet(path)


def run_curate_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curates ``inventory_raw`` of a table folder and publishes it; returns the curated table."""
    root = run_folder(spark, "curate_inventory")
    curated = curate_inventory(TableSource(spark, source_dir).inventory_raw())
    path = publish_curated(curated, os.path.join(root, "curated"), "inventory",
                           ParquetServingTable(os.path.join(root, "serving", "inventory")))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- quarantine

def _bad_number(c: str) -> F.Column:
    return F.col(c).isNotNull() & to_int(c).isNull()


def _bad_date(c: str) -> F.Column:
    return F.col(c).isNotNull() & leading_date(c).isNull()


def orders_quarantine(raw: DataFrame) -> DataFrame:
    """Raw order rows the curation drops or cannot fully read, with the first problem.

    Problems in order: ``missing_key``, ``bad_qty``, ``bad_days``,
    ``bad_order_date``, ``bad_delivery_date``.
    """
    problem = (F.when(~_keys_present(ORDER_KEYS), F.lit("missing_key"))
                .when(_bad_number("order_qty"), F.lit("bad_qty"))
                .when(_bad_number("delivery_time_days"), F.lit("bad_days"))
                .when(_bad_date("order_date"), F.lit("bad_order_date"))
                .when(_bad_date("delivery_date"), F.lit("bad_delivery_date")))
    return (raw.select(*ORDERS_COLUMNS, problem.alias("problem"))
               .where(F.col("problem").isNotNull()))


def _bad_cost(c: str) -> F.Column:
    d = to_double(c, allow_special=True)
    return F.col(c).isNotNull() & (d.isNull() | F.isnan(d))


def inventory_quarantine(raw: DataFrame) -> DataFrame:
    """Raw inventory rows the curation drops or cannot fully read, with the first problem.

    Problems in order: ``missing_key``, ``bad_stock``, ``bad_reorder``,
    ``bad_cost``, ``bad_date``.
    """
    problem = (F.when(~_keys_present(INVENTORY_KEYS), F.lit("missing_key"))
                .when(_bad_number("stock_level"), F.lit("bad_stock"))
                .when(_bad_number("reorder_level"), F.lit("bad_reorder"))
                .when(_bad_cost("transport_cost"), F.lit("bad_cost"))
                .when(_bad_date("last_updated"), F.lit("bad_date")))
    return (raw.select(*INVENTORY_COLUMNS, problem.alias("problem"))
               .where(F.col("problem").isNotNull()))


def run_orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes quarantined order rows beside the curated orders; returns them."""
    root = run_folder(spark, "orders_quarantine")
    raw = TableSource(spark, source_dir).orders_raw()
    publish_curated(curate_orders(raw), os.path.join(root, "curated"), "orders")
    path = publish_curated(orders_quarantine(raw), os.path.join(root, "curated"), "orders_quarantine")
    return spark.read.parquet(path)


def run_inventory_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes quarantined inventory rows beside the curated inventory; returns them."""
    root = run_folder(spark, "inventory_quarantine")
    raw = TableSource(spark, source_dir).inventory_raw()
    publish_curated(curate_inventory(raw), os.path.join(root, "curated"), "inventory")
    path = publish_curated(inventory_quarantine(raw), os.path.join(root, "curated"),
                           "inventory_quarantine")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- quality

def _profile(raw: DataFrame, columns, unreadable: dict, negative: dict | None) -> DataFrame:
    """One row per raw column with missing/blank/padded/unreadable counts.

    All counts come from one aggregation over the extract (one scan, partial
    aggregates), then the single result row is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = F.col(c)
        blank = v.isNotNull() & (F.trim(v, F.lit(" ")) == "")
        padded = v.isNotNull() & ~blank & v.rlike(r"(?U)^\s|\s$")
        aggs += [F.count_if(v.isNull()).alias(f"{c}__nulls"),
                 F.count_if(blank).alias(f"{c}__blanks"),
                 F.count_if(padded).alias(f"{c}__padded"),
                 (F.count_if(v.isNotNull() & unreadable[c]) if c in unreadable
                  else F.lit(0).cast("bigint")).alias(f"{c}__unreadable")]
        if negative is not None:
            aggs.append((F.count_if(negative[c]) if c in negative
                         else F.lit(0).cast("bigint")).alias(f"{c}__negative"))
    wide = raw.agg(*aggs)
    fields = ["nulls", "blanks", "padded", "unreadable"] + (["negative"] if negative is not None else [])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in columns]))
    return wide.select(rows.alias("_r")).select("_r.*")


def orders_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw orders column: rows, NULLs, blanks, padded and unreadable values."""
    unreadable = {"order_qty": to_int("order_qty").isNull(),
                  "delivery_time_days": to_int("delivery_time_days").isNull(),
                  "order_date": leading_date("order_date").isNull(),
                  "delivery_date": leading_date("delivery_date").isNull()}
    return _profile(raw, ORDERS_COLUMNS, unreadable, None)


def inventory_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw inventory column: rows, NULLs, blanks, padded, unreadable and negative values."""
    cost = to_double("transport_cost", allow_special=True)
    unreadable = {"stock_level": to_int("stock_level").isNull(),
                  "reorder_level": to_int("reorder_level").isNull(),
                  "transport_cost": cost.isNull() | F.isnan(cost),
                  "last_updated": leading_date("last_updated").isNull()}
    negative = {"stock_level": F.coalesce(to_int("stock_level") < 0, F.lit(False)),
                "transport_cost": F.coalesce((cost < 0) & ~F.isnan(cost), F.lit(False))}
    return _profile(raw, INVENTORY_COLUMNS, unreadable, negative)


def run_orders_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_quality_report(TableSource(spark, source_dir).orders_raw())


def run_inventory_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory_quality_report(TableSource(spark, source_dir).inventory_raw())


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _curated_orders_sql() -> str:
    days = f"coalesce({S.int32('delivery_time_days')}, 0)"
    return f"""SELECT order_id, {S.space_trim('warehouse')} AS warehouse,
  upper({S.space_trim('region')}) AS region, {S.space_trim('product')} AS product,
  coalesce({S.int32('order_qty')}, 0) AS order_qty,
  {S.leading_date('order_date')} AS order_date, {S.leading_date('delivery_date')} AS delivery_date,
  {days} AS delivery_time_days, upper({S.space_trim('status')}) AS status,
  CASE WHEN {days} > 5 THEN 'Delayed' ELSE 'On-Time' END AS delivery_status
FROM orders_raw
WHERE order_id IS NOT NULL AND warehouse IS NOT NULL AND region IS NOT NULL"""


def _curated_inventory_sql(with_snapshot_time: bool = False) -> str:
    stock = f"coalesce({S.int32('stock_level')}, 0)"
    level = f"coalesce({S.int32('reorder_level')}, 0)"
    cost = S.num_special("transport_cost")
    snapshot = f",\n  {S.date_time('last_updated')} AS snapshot_time" if with_snapshot_time else ""
    return f"""SELECT inventory_id, {S.space_trim('warehouse')} AS warehouse,
  {S.space_trim('product')} AS product, {stock} AS stock_level, {level} AS reorder_level,
  upper({S.space_trim('supplier')}) AS supplier, {S.leading_date('last_updated')} AS last_updated,
  CASE WHEN {cost} IS NULL OR isnan({cost}) THEN 0.0 ELSE {cost} END AS transport_cost,
  CASE WHEN {stock} < {level} THEN 'Yes' ELSE 'No' END AS reorder_flag{snapshot}
FROM inventory_raw
WHERE inventory_id IS NOT NULL AND warehouse IS NOT NULL AND product IS NOT NULL"""


CURATED_ORDERS_SQL = _curated_orders_sql()
CURATED_INVENTORY_SQL = _curated_inventory_sql()
CURATED_INVENTORY_WITH_TIME_SQL = _curated_inventory_sql(with_snapshot_time=True)

ORDERS_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT *, CASE
    WHEN order_id IS NULL OR warehouse IS NULL OR region IS NULL THEN 'missing_key'
    WHEN order_qty IS NOT NULL AND {S.int32('order_qty')} IS NULL THEN 'bad_qty'
    WHEN delivery_time_days IS NOT NULL AND {S.int32('delivery_time_days')} IS NULL THEN 'bad_days'
    WHEN order_date IS NOT NULL AND {S.leading_date('order_date')} IS NULL THEN 'bad_order_date'
    WHEN delivery_date IS NOT NULL AND {S.leading_date('delivery_date')} IS NULL THEN 'bad_delivery_date'
  END AS problem FROM orders_raw) WHERE problem IS NOT NULL"""

_COST = S.num_special("transport_cost")
INVENTORY_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT *, CASE
    WHEN inventory_id IS NULL OR warehouse IS NULL OR product IS NULL THEN 'missing_key'
    WHEN stock_level IS NOT NULL AND {S.int32('stock_level')} IS NULL THEN 'bad_stock'
    WHEN reorder_level IS NOT NULL AND {S.int32('reorder_level')} IS NULL THEN 'bad_reorder'
    WHEN transport_cost IS NOT NULL AND ({_COST} IS NULL OR isnan({_COST})) THEN 'bad_cost'
    WHEN last_updated IS NOT NULL AND {S.leading_date('last_updated')} IS NULL THEN 'bad_date'
  END AS problem FROM inventory_raw) WHERE problem IS NOT NULL"""

# ASCII white space as the padded-value check sees it.
_PAD = r"[ \t\n\x{0B}\f\r]"


def _quality_sql(table: str, columns, unreadable: dict, negative: dict | None) -> str:
    parts = []
    for c in columns:
        blank = f"({c} IS NOT NULL AND trim({c}, ' ') = '')"
        padded = f"({c} IS NOT NULL AND NOT {blank} AND regexp_matches({c}, '^{_PAD}|{_PAD}$'))"
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {unreadable[c]})" if c in unreadable else "0"
        cols = [f"'{c}' AS column_name", "count(*) AS rows",
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls",
                f"count(*) FILTER (WHERE {blank}) AS blanks",
                f"count(*) FILTER (WHERE {padded}) AS padded",
                f"CAST({bad} AS BIGINT) AS unreadable"]
        if negative is not None:
            neg = f"count(*) FILTER (WHERE {negative[c]})" if c in negative else "0"
            cols.append(f"CAST({neg} AS BIGINT) AS negative")
        parts.append("SELECT " + ", ".join(cols) + f" FROM {table}")
    return "\nUNION ALL\n".join(parts)


ORDERS_QUALITY_REPORT_SQL = _quality_sql(
    "orders_raw", ORDERS_COLUMNS,
    {"order_qty": f"{S.int32('order_qty')} IS NULL",
     "delivery_time_days": f"{S.int32('delivery_time_days')} IS NULL",
     "order_date": f"{S.leading_date('order_date')} IS NULL",
     "delivery_date": f"{S.leading_date('delivery_date')} IS NULL"}, None)

INVENTORY_QUALITY_REPORT_SQL = _quality_sql(
    "inventory_raw", INVENTORY_COLUMNS,
    {"stock_level": f"{S.int32('stock_level')} IS NULL",
     "reorder_level": f"{S.int32('reorder_level')} IS NULL",
     "transport_cost": f"({_COST} IS NULL OR isnan({_COST}))",
     "last_updated": f"{S.leading_date('last_updated')} IS NULL"},
    {"stock_level": f"coalesce({S.int32('stock_level')} < 0, false)",
     "transport_cost": f"coalesce({_COST} < 0 AND NOT isnan({_COST}), false)"})
