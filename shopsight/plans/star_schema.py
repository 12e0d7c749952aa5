"""The dashboards' reporting model: order and stock facts that share their warehouses and products."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.text import fold_text
from shopsight.plans.refresh import run_orders_upsert_merge
from shopsight.plans.supply_chain import curate_inventory
from shopsight.sources.tables import TableSource
from shopsight.sources.workspace import run_folder

DIMENSIONS = ("warehouse", "product")


def dimension_members(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per warehouse and per product that either table names.

    Names that differ only in case, width or white space are one member, called by
    its most frequent spelling (``name``); ``variants`` lists them all.  Names without
    any visible character belong to no member.
    """
    def names(table, order_rows, stock_rows):
        both = F.inline(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in DIMENSIONS)))
        return (table.select(both).groupBy("dimension", "name").agg(F.count("*").alias("rows"))
                .select("dimension", "name", (F.col("rows") * order_rows).alias("order_rows"),
                        (F.col("rows") * stock_rows).alias("stock_rows")))

    spellings = (names(orders, 1, 0).unionByName(names(stock, 0, 1)).groupBy("dimension", "name")
                 .agg(F.sum("order_rows").alias("order_rows"), F.sum("stock_rows").alias("stock_rows"))
                 # as a generated column, or the filter would fold the names of all rows before they are counted
                 .select("*", F.explode(F.array(fold_text("name"))).alias("folded")).where("folded is not null"))
    most_frequent = F.min(F.struct(-F.col("order_rows") - F.col("stock_rows"), "name")).getField("name")
    return (spellings.groupBy("dimension", "folded")
            .agg(most_frequent.alias("name"), F.count("*").alias("spellings"), F.sum("order_rows").alias("order_rows"),
                 F.sum("stock_rows").alias("stock_rows"), F.collect_list("name").alias("variants"))
            .drop("folded").withColumn("member_key", F.monotonically_increasing_id()))


def with_member_keys(facts: DataFrame, members: DataFrame) -> DataFrame:
    """``facts`` with ``warehouse_key`` and ``product_key`` in place of names, NULL for names without a member."""
    for dimension in DIMENSIONS:
        keys = (members.where(F.col("dimension") == dimension)
                .select(F.explode("variants").alias(dimension), F.col("member_key").alias(f"{dimension}_key")))
        facts = facts.join(keys, dimension, "left").drop(dimension)
    return facts


def publish_star_schema(orders: DataFrame, stock: DataFrame, root: str) -> DataFrame:
    """Writes ``dimensions`` (a folder for each), ``order_facts`` and ``stock_facts`` below ``root``.

    Returns the members of both dimensions.  Their keys are those of this run, so all
    tables are replaced together.
    """
    path = lambda name: os.path.join(root, name)
    dimension_members(orders, stock).write.partitionBy("dimension").parquet(path("dimensions"))
    members = orders.sparkSession.read.parquet(path("dimensions"))
    with_member_keys(orders, members).write.parquet(path("order_facts"))
    with_member_keys(stock, members).write.parquet(path("stock_facts"))
    return members


def run_supply_chain_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the model of a table folder, all later order extracts merged in; returns the dimensions."""
    members = publish_star_schema(run_orders_upsert_merge(spark, source_dir),
                                  curate_inventory(TableSource(spark, source_dir).inventory_raw()),
                                  run_folder(spark, "supply_chain_star_schema"))
    return members.select("dimension", "member_key", "name", "spellings", "order_rows", "stock_rows")
