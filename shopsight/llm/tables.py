"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.sources.workspace import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``; ``folder`` may be on any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df``, written once to the shared work folder and read from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def few_texts(batches: Iterator[pa.RecordBatch], most: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` rows, so that what is made of the texts stays small."""
    for batch in batches:
        for row in range(0, len(batch), most):
            yield batch.slice(row, most)


def some_of(rows: DataFrame, by: str, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of the column ``by``; all if there are fewer."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.expr(f"pmod(xxhash64({by}), 1000000)") < share * 1000000)
