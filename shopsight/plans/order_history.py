"""Orders over time: their versions across extracts, and the stock at hand when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.plans.supply_chain import (CURATED_INVENTORY_WITH_TIME_SQL, CURATED_ORDER_COLUMNS, CURATED_ORDERS_SQL,
                                          curate_inventory, curate_orders)
from shopsight.sources.tables import TableSource


def order_change_history(orders_raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of every order, with the times at which it became valid and was replaced.

    An extract gives an order's state: its distinct curated rows in that extract.
    A version lasts from the extract that brings a new state (``valid_from``, NULL
    for ``orders_raw``) to the next one that changes it (``valid_to``, NULL for the
    latest version).  Extracts without the order change nothing.

    States are compared by digests, so an order holds one row per extract in the
    window, however many rows it has.
    """
    first = curate_orders(orders_raw).withColumn("valid_from", F.lit(None).cast("timestamp"))
    later = curate_orders(arrivals.withColumnRenamed("received_at", "valid_from"), carry=("valid_from",))
    rows = first.unionByName(later).distinct()
    # hashes skip NULLs, so which columns are NULL is hashed as well
    values = [F.col(c) for c in CURATED_ORDER_COLUMNS]
    digest = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), *values, *(v.isNull() for v in values)))
    states = rows.groupBy("order_id", "valid_from").agg(
        F.struct(F.count("*"), digest(1), digest(2)).alias("state"))
    extracts = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first())
    changes = (states.withColumn("before", F.lag("state").over(extracts))
               .where("before is null or state <> before")
               .select(F.col("order_id").alias("id"), F.col("valid_from").alias("since"),
                       F.lead("valid_from").over(extracts).alias("valid_to")))
    return (rows.join(changes, (rows.order_id == changes.id) & rows.valid_from.eqNullSafe(changes.since))
            .select(*CURATED_ORDER_COLUMNS, "valid_from", "valid_to"))


def run_order_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TableSource(spark, source_dir)
    return order_change_history(source.orders_raw(), source.orders_arrivals())


def stock_by_day(inventory_raw: DataFrame) -> DataFrame:
    """(warehouse, product, day, items, stock): by how much items and stock change on a day.

    An item's newest snapshot of a day holds until the item's next day with a
    snapshot, when it may also move to another warehouse or product.
    """
    snapshots = curate_inventory(inventory_raw, with_snapshot_time=True).where("snapshot_time is not null")
    days = snapshots.groupBy("inventory_id", "last_updated").agg(F.max("snapshot_time").alias("snapshot_time"))
    # one row per item and day
    item = Window.partitionBy("inventory_id").orderBy("last_updated")
    days = days.withColumn("until", F.lead("last_updated").over(item)).drop("last_updated")
    held = (snapshots.distinct().join(days, ["inventory_id", "snapshot_time"])
            .groupBy("inventory_id", "last_updated", "until", "warehouse", "product")
            .agg(F.sum(F.col("stock_level").cast("long")).alias("stock")))
    change = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("items"), (sign * F.col("stock")).alias("stock"))
    return (held.select("warehouse", "product", F.inline(F.array(change("last_updated", 1), change("until", -1))))
            .where("day is not null"))


def stock_at_order_time(orders_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """Each curated order with the items and the stock that its warehouse held of the product on the order date.

    ``short`` tells whether the stock was below the ordered quantity.  Stock is
    NULL, and ``items`` 0, where nothing was held or the order has no product or date.

    Orders ask only for distinct days of a warehouse and product.  These are
    placed among the days on which stock changed, and a running sum answers them,
    so no window holds more rows than there are days.
    """
    orders = curate_orders(orders_raw).select("order_id", "warehouse", "product", "order_date", "order_qty", "delivery_status")
    asked = (orders.where("product is not null and order_date is not null")
             .select("warehouse", "product", F.col("order_date").alias("day"), F.lit(0).alias("items"),
                     F.lit(0).cast("long").alias("stock"), F.lit(True).alias("asked")).distinct())
    daily = (stock_by_day(inventory_raw).withColumn("asked", F.lit(False)).unionByName(asked)
             .groupBy("warehouse", "product", "day")
             .agg(F.sum("items").alias("items"), F.sum("stock").alias("stock"), F.max("asked").alias("asked")))
    so_far = Window.partitionBy("warehouse", "product").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    answers = (daily.select("warehouse", "product", F.col("day").alias("order_date"), "asked",
                            F.sum("items").over(so_far).alias("items"), F.sum("stock").over(so_far).alias("stock"))
               .where("asked and items > 0").drop("asked"))
    return (orders.join(answers, ["warehouse", "product", "order_date"], "left")
            .select("order_id", "warehouse", "product", "order_date", "order_qty", "delivery_status",
                    F.coalesce("items", F.lit(0)).cast("long").alias("items"), "stock",
                    (F.col("stock") < F.col("order_qty")).alias("short")))


def run_stock_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TableSource(spark, source_dir)
    return stock_at_order_time(source.orders_raw(), source.inventory_raw())


# ---------------------------------------------------------------- reference SQL (DuckDB)

STOCK_AT_ORDER_TIME_SQL = f"""WITH s AS (SELECT DISTINCT * FROM ({CURATED_INVENTORY_WITH_TIME_SQL}) WHERE snapshot_time IS NOT NULL),
  o AS ({CURATED_ORDERS_SQL}),
  asked AS (SELECT DISTINCT warehouse, product, order_date FROM o),
  held AS (
    SELECT a.*, count(DISTINCT s.inventory_id) AS items, CAST(sum(s.stock_level) AS BIGINT) AS stock
    FROM asked a JOIN s ON s.warehouse = a.warehouse AND s.product = a.product AND s.last_updated <= a.order_date
    WHERE NOT EXISTS (SELECT 1 FROM s n WHERE n.inventory_id = s.inventory_id AND n.last_updated <= a.order_date
                      AND n.snapshot_time > s.snapshot_time)
    GROUP BY ALL)
SELECT o.order_id, o.warehouse, o.product, o.order_date, o.order_qty, o.delivery_status, coalesce(h.items, 0) AS items,
  h.stock, h.stock < o.order_qty AS short
FROM o LEFT JOIN held h ON h.warehouse = o.warehouse AND h.product = o.product AND h.order_date = o.order_date"""

_VALUES = ", ".join(CURATED_ORDER_COLUMNS)
_ARRIVED = CURATED_ORDERS_SQL.replace("FROM orders_raw", "FROM orders_arrivals").replace("SELECT", "SELECT received_at AS valid_from,", 1)
ORDER_CHANGE_HISTORY_SQL = f"""WITH r AS (SELECT DISTINCT {_VALUES}, valid_from FROM (
    SELECT *, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM ({CURATED_ORDERS_SQL}) UNION ALL BY NAME ({_ARRIVED}))),
  states AS (SELECT order_id, valid_from, list(ROW({_VALUES}) ORDER BY {_VALUES}) AS state FROM r GROUP BY ALL),
  changes AS (SELECT * FROM (SELECT *, lag(state) OVER w AS before FROM states
                             WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST))
              WHERE before IS NULL OR state IS DISTINCT FROM before),
  periods AS (SELECT order_id, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS valid_to
              FROM changes)
SELECT r.*, p.valid_to FROM r JOIN periods p ON p.order_id = r.order_id AND p.valid_from IS NOT DISTINCT FROM r.valid_from"""
