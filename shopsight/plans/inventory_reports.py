"""Current stock and stock history from inventory snapshots.

Each item (``inventory_id``) has several snapshots; the newest readable one is
its current state.  "Current" is found with a partial max per item joined back
on (item, time), which stays balanced even when one item holds a large share
of all snapshots (see :func:`shopsight.operators.latest.latest_per_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.parsing import to_double
from shopsight.operators.latest import latest_per_key, previous_in_order, utc_day
from shopsight.operators.quantiles import approx_quantiles
from shopsight.plans.supply_chain import (CURATED_INVENTORY_COLUMNS, CURATED_INVENTORY_SQL,
                                          CURATED_INVENTORY_WITH_TIME_SQL, CURATED_ORDERS_SQL,
                                          curate_inventory, curate_orders)
from shopsight.sources.tables import TableSource

CURRENT_COLUMNS = CURATED_INVENTORY_COLUMNS + ("snapshot_time",)


def inventory_current(raw: DataFrame, extra: dict | None = None) -> DataFrame:
    """The newest snapshot(s) of every item, with ``snapshot_time``.

    ``extra`` adds columns computed from the raw row (carried through the
    de-duplication) for reports that need more than the curated columns.
    """
    extra = extra or {}
    if extra:
        raw = raw.withColumns(extra)
    curated = curate_inventory(raw, with_snapshot_time=True, carry=tuple(extra))
    return latest_per_key(curated, "inventory_id", "snapshot_time")


def inventory_reorder_alerts(current: DataFrame) -> DataFrame:
    """Current items below their reorder level, with the shortfall."""
    return (current.where(F.col("reorder_flag") == "Yes")
                   .select("inventory_id", "warehouse", "product", "supplier", "stock_level",
                           "reorder_level",
                           F.try_subtract("reorder_level", "stock_level").alias("shortfall"),
                           "snapshot_time"))


def supplier_scorecard(current: DataFrame) -> DataFrame:
    """Per supplier: items, current rows, reorder share, mean cost and total stock."""
    reorder = F.count_if(F.col("reorder_flag") == "Yes")
    return current.groupBy("supplier").agg(
        F.countDistinct("inventory_id").alias("items"),
        F.count(F.lit(1)).alias("rows"),
        reorder.alias("reorder_rows"),
        (reorder / F.count(F.lit(1))).alias("reorder_share"),
        F.avg("transport_cost").alias("avg_transport_cost"),
        F.sum(F.col("stock_level").cast("long")).alias("total_stock"))


def warehouse_stock_summary(current: DataFrame) -> DataFrame:
    """Per warehouse: items, total stock, items with negative stock, total transport cost."""
    return current.groupBy("warehouse").agg(
        F.countDistinct("inventory_id").alias("items"),
        F.sum(F.col("stock_level").cast("long")).alias("total_stock"),
        F.countDistinct(F.when(F.col("stock_level") < 0, F.col("inventory_id"))).alias("negative_items"),
        F.sum("transport_cost").alias("total_transport_cost"))


def _history(raw: DataFrame) -> DataFrame:
    curated = curate_inventory(raw, with_snapshot_time=True)
    return curated.where(F.col("snapshot_time").isNotNull()).distinct()


_HISTORY_ORDER = ("snapshot_time", "stock_level", "warehouse", "product", "reorder_level",
                  "supplier", "last_updated", "transport_cost", "reorder_flag")


def stock_change_history(raw: DataFrame) -> DataFrame:
    """Per item, the stock change between consecutive distinct snapshots."""
    hist = previous_in_order(_history(raw), "inventory_id", _HISTORY_ORDER, "stock_level",
                             "previous_stock", utc_day("snapshot_time"))
    return hist.select("inventory_id", "snapshot_time", "stock_level", "previous_stock",
                       F.try_subtract("stock_level", "previous_stock").alias("change"))


def inventory_reorder_transitions(raw: DataFrame) -> DataFrame:
    """Snapshots where an item newly needs reordering or has recovered."""
    hist = previous_in_order(_history(raw), "inventory_id", _HISTORY_ORDER, "reorder_flag", "_prev",
                             utc_day("snapshot_time"))
    transition = (F.when((F.col("reorder_flag") == "Yes") & (F.col("_prev") == "No"), "needs_reorder")
                   .when((F.col("reorder_flag") == "No") & (F.col("_prev") == "Yes"), "recovered"))
    return (hist.select("inventory_id", "snapshot_time", "stock_level", "reorder_level",
                        transition.alias("transition"))
                .where(F.col("transition").isNotNull()))


def transport_cost_quantiles_approx(raw: DataFrame) -> DataFrame:
    """Approximate p50/p95 transport cost per supplier over current snapshots.

    Costs that were missing or unreadable in the extract (and so filled with
    0.0 by the curation) are left out.
    """
    cost = to_double("transport_cost", allow_special=True)
    current = inventory_current(raw, {"cost_known": cost.isNotNull() & ~F.isnan(cost)})
    values = current.where(F.col("cost_known"))
    return approx_quantiles(values, ["supplier"], "transport_cost", [0.5, 0.95],
                            ["p50_cost", "p95_cost"], "cost_count")


def ordered_products_without_inventory(orders_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """(warehouse, product) pairs with orders but no inventory record at all.

    Both sides are reduced to their distinct pairs before the anti-join, so the
    join shuffles one row per pair rather than raw rows.
    """
    orders = (curate_orders(orders_raw).where(F.col("product").isNotNull())
              .groupBy("warehouse", "product")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum(F.col("order_qty").cast("long")).alias("quantity")))
    stocked = curate_inventory(inventory_raw).select("warehouse", "product").distinct()
    return orders.join(stocked, ["warehouse", "product"], "left_anti")


def stock_vs_demand(orders_raw: DataFrame, inventory_raw: DataFrame, as_of=None) -> DataFrame:
    """Current stock against the last 30 days of ordered quantity, per (warehouse, product).

    ``as_of`` defaults to the latest curated order date.  ``days_of_cover`` is
    stock / (demand / 30), NULL without demand.
    """
    orders = curate_orders(orders_raw)
    # the default cut-off stays inside the plan as a scalar subquery
    as_of_col = (orders.select(F.max("order_date")).scalar() if as_of is None
                 else F.lit(as_of).cast("date"))
    demand = (orders.where(F.col("order_date").between(F.date_sub(as_of_col, 29), as_of_col)
                           & F.col("product").isNotNull())
                    .groupBy("warehouse", "product")
                    .agg(F.sum(F.col("order_qty").cast("long")).alias("demand")))
    stock = (inventory_current(inventory_raw).where(F.col("product").isNotNull())
             .groupBy("warehouse", "product")
             .agg(F.sum(F.col("stock_level").cast("long")).alias("stock")))
    both = stock.join(demand, ["warehouse", "product"], "full_outer")
    stock_c = F.coalesce("stock", F.lit(0)).cast("long")
    demand_c = F.coalesce("demand", F.lit(0)).cast("long")
    cover = F.when(demand_c != 0, stock_c / (demand_c / F.lit(30.0)))
    return both.select("warehouse", "product", stock_c.alias("stock"), demand_c.alias("demand"),
                       cover.alias("days_of_cover"))


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableSource(spark, source_dir).inventory_raw()


def run_inventory_current(spark, source_dir):
    return inventory_current(_raw(spark, source_dir)).select(*CURRENT_COLUMNS)


def run_inventory_reorder_alerts(spark, source_dir):
    return inventory_reorder_alerts(inventory_current(_raw(spark, source_dir)))


def run_supplier_scorecard(spark, source_dir):
    return supplier_scorecard(inventory_current(_raw(spark, source_dir)))


def run_warehouse_stock_summary(spark, source_dir):
    return warehouse_stock_summary(inventory_current(_raw(spark, source_dir)))


def run_stock_change_history(spark, source_dir):
    return stock_change_history(_raw(spark, source_dir))


def run_inventory_reorder_transitions(spark, source_dir):
    return inventory_reorder_transitions(_raw(spark, source_dir))


def run_transport_cost_quantiles_approx(spark, source_dir):
    return transport_cost_quantiles_approx(_raw(spark, source_dir))


def run_ordered_products_without_inventory(spark, source_dir):
    src = TableSource(spark, source_dir)
    return ordered_products_without_inventory(src.orders_raw(), src.inventory_raw())


def run_stock_vs_demand(spark, source_dir):
    src = TableSource(spark, source_dir)
    return stock_vs_demand(src.orders_raw(), src.inventory_raw())


# ---------------------------------------------------------------- reference SQL (DuckDB)

INVENTORY_CURRENT_SQL = f"""WITH c AS (SELECT DISTINCT * FROM ({CURATED_INVENTORY_WITH_TIME_SQL})
                                   WHERE snapshot_time IS NOT NULL)
SELECT c.* FROM c JOIN (SELECT inventory_id, max(snapshot_time) AS t FROM c GROUP BY 1) m
  ON c.inventory_id = m.inventory_id AND c.snapshot_time = m.t"""

_CURRENT = f"WITH cur AS ({INVENTORY_CURRENT_SQL})\n"

INVENTORY_REORDER_ALERTS_SQL = _CURRENT + """SELECT inventory_id, warehouse, product, supplier, stock_level,
  reorder_level, reorder_level - stock_level AS shortfall, snapshot_time
FROM cur WHERE reorder_flag = 'Yes'"""

SUPPLIER_SCORECARD_SQL = _CURRENT + """SELECT supplier, count(DISTINCT inventory_id) AS items, count(*) AS rows,
  count(*) FILTER (WHERE reorder_flag = 'Yes') AS reorder_rows,
  (count(*) FILTER (WHERE reorder_flag = 'Yes')) / count(*) AS reorder_share,
  avg(transport_cost) AS avg_transport_cost, CAST(sum(stock_level) AS BIGINT) AS total_stock
FROM cur GROUP BY supplier"""

WAREHOUSE_STOCK_SUMMARY_SQL = _CURRENT + """SELECT warehouse, count(DISTINCT inventory_id) AS items,
  CAST(sum(stock_level) AS BIGINT) AS total_stock,
  count(DISTINCT inventory_id) FILTER (WHERE stock_level < 0) AS negative_items,
  sum(transport_cost) AS total_transport_cost
FROM cur GROUP BY warehouse"""

STOCK_CHANGE_HISTORY_SQL = f"""WITH h AS (SELECT DISTINCT * FROM ({CURATED_INVENTORY_WITH_TIME_SQL})
                                   WHERE snapshot_time IS NOT NULL)
SELECT inventory_id, snapshot_time, stock_level, previous_stock, stock_level - previous_stock AS change
FROM (SELECT *, lag(stock_level) OVER (PARTITION BY inventory_id ORDER BY snapshot_time NULLS FIRST,
        stock_level NULLS FIRST, warehouse NULLS FIRST, product NULLS FIRST, reorder_level NULLS FIRST,
        supplier NULLS FIRST, last_updated NULLS FIRST, transport_cost NULLS FIRST,
        reorder_flag NULLS FIRST) AS previous_stock FROM h)"""

ORDERED_PRODUCTS_WITHOUT_INVENTORY_SQL = f"""WITH o AS ({CURATED_ORDERS_SQL}), i AS ({CURATED_INVENTORY_SQL})
SELECT warehouse, product, count(*) AS orders, CAST(sum(order_qty) AS BIGINT) AS quantity
FROM o WHERE product IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM i WHERE i.warehouse = o.warehouse AND i.product = o.product)
GROUP BY ALL"""

INVENTORY_REORDER_TRANSITIONS_SQL = f"""WITH h AS (SELECT DISTINCT * FROM ({CURATED_INVENTORY_WITH_TIME_SQL})
                                   WHERE snapshot_time IS NOT NULL),
l AS (SELECT *, lag(reorder_flag) OVER (PARTITION BY inventory_id ORDER BY snapshot_time NULLS FIRST,
        stock_level NULLS FIRST, warehouse NULLS FIRST, product NULLS FIRST, reorder_level NULLS FIRST,
        supplier NULLS FIRST, last_updated NULLS FIRST, transport_cost NULLS FIRST,
        reorder_flag NULLS FIRST) AS prev FROM h)
SELECT inventory_id, snapshot_time, stock_level, reorder_level,
  CASE WHEN reorder_flag = 'Yes' THEN 'needs_reorder' ELSE 'recovered' END AS transition
FROM l WHERE prev IS NOT NULL AND prev <> reorder_flag"""

STOCK_VS_DEMAND_SQL = f"""WITH o AS (SELECT * FROM ({CURATED_ORDERS_SQL})),
a AS (SELECT max(order_date) AS as_of FROM o),
d AS (SELECT warehouse, product, CAST(sum(order_qty) AS BIGINT) AS demand FROM o, a
      WHERE order_date BETWEEN a.as_of - INTERVAL 29 DAY AND a.as_of
        AND product IS NOT NULL GROUP BY warehouse, product),
s AS (SELECT warehouse, product, CAST(sum(stock_level) AS BIGINT) AS stock
      FROM ({INVENTORY_CURRENT_SQL}) WHERE product IS NOT NULL GROUP BY warehouse, product)
SELECT coalesce(s.warehouse, d.warehouse) AS warehouse, coalesce(s.product, d.product) AS product,
  coalesce(stock, 0) AS stock, coalesce(demand, 0) AS demand,
  CASE WHEN coalesce(demand, 0) <> 0 THEN coalesce(stock, 0) / (demand / 30.0) END AS days_of_cover
FROM s FULL OUTER JOIN d ON s.warehouse = d.warehouse AND s.product = d.product"""
