"""Which pending orders the stock at hand can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.plans.inventory_reports import INVENTORY_CURRENT_SQL, inventory_current
from shopsight.plans.refresh import MERGED_ORDERS_SQL, run_orders_upsert_merge
from shopsight.sources.tables import TableSource


def open_order_allocation(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Gives each warehouse's stock of a product to its pending orders, oldest first.

    ``orders`` are curated; exact repeats count once.  ``current`` is the current
    inventory.  ``allocated`` is what an order gets and ``missing`` what it lacks.
    Orders without a date come last, and those without a product get nothing.

    Stock is first carried over whole days and then within each day, so no window
    holds all orders of a product that most customers want.
    """
    wanted = F.greatest("order_qty", F.lit(0)).cast("long")
    pending = (orders.where("status = 'PENDING'").distinct()
               .select("order_id", "warehouse", "product", "order_date", "order_qty", wanted.alias("wanted")))
    stock = current.groupBy("warehouse", "product").agg(F.sum("stock_level").cast("long").alias("stock"))
    earlier = lambda *keys: Window.partitionBy("warehouse", "product", *keys).rowsBetween(Window.unboundedPreceding, -1)
    taken = lambda window: F.coalesce(F.sum("wanted").over(window), F.lit(0))
    days = (pending.groupBy("warehouse", "product", "order_date").agg(F.sum("wanted").alias("wanted"))
            .withColumn("taken", taken(earlier().orderBy(F.col("order_date").asc_nulls_last())))
            .join(stock, ["warehouse", "product"])
            .select(F.struct("warehouse", "product", "order_date").alias("day"), (F.col("stock") - F.col("taken")).alias("left")))
    orders_of_day = pending.withColumn("taken", taken(earlier("order_date").orderBy("order_id", "order_qty")))
    left = F.coalesce(F.col("left"), F.lit(0)) - F.col("taken")
    return (orders_of_day.join(days, F.struct("warehouse", "product", "order_date").eqNullSafe(F.col("day")), "left")
            .withColumn("allocated", F.greatest(F.least("wanted", left), F.lit(0)))
            .select("order_id", "warehouse", "product", "order_date", "order_qty", "allocated",
                    (F.col("wanted") - F.col("allocated")).alias("missing")))


def run_open_order_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocates to the pending ones of the orders with all later extracts merged in."""
    return open_order_allocation(run_orders_upsert_merge(spark, source_dir),
                                 inventory_current(TableSource(spark, source_dir).inventory_raw()))


# ---------------------------------------------------------------- reference SQL (DuckDB)

OPEN_ORDER_ALLOCATION_SQL = f"""WITH p AS (SELECT DISTINCT * FROM ({MERGED_ORDERS_SQL}) WHERE status = 'PENDING'),
  s AS (SELECT warehouse, product, greatest(sum(stock_level), 0) AS stock FROM ({INVENTORY_CURRENT_SQL}) GROUP BY ALL),
  q AS (SELECT p.*, coalesce(s.stock, 0) AS stock, greatest(order_qty, 0) AS wanted,
          sum(greatest(order_qty, 0)) OVER (PARTITION BY p.warehouse, p.product
            ORDER BY order_date NULLS LAST, order_id, order_qty ROWS UNBOUNDED PRECEDING) AS so_far
        FROM p LEFT JOIN s ON s.warehouse = p.warehouse AND s.product = p.product),
  a AS (SELECT *, CAST(greatest(least(wanted, stock - so_far + wanted), 0) AS BIGINT) AS allocated FROM q)
SELECT order_id, warehouse, product, order_date, order_qty, allocated, CAST(wanted - allocated AS BIGINT) AS missing FROM a"""
