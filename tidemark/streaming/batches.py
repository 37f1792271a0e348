"""Stored results of a stream: one Parquet folder for each micro-batch.

A batch overwrites the folder named by its number, ``<table>/batch=<number>``, with
the rows that it changed.  So a batch that a restarted stream repeats changes
nothing.  Readers take the newest row of each key.  The stream's checkpoint is
``<table>/_checkpoint``, so a table always follows one stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, table: str, number: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(table, f"batch={number}"))


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored rows with their ``batch``, or those of the batches ``before`` a number."""
    schema = f"{schema}, batch bigint"
    try:
        rows = spark.read.schema(schema).parquet(table)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)
    return rows if before is None else rows.where(F.col("batch") < before)


def newest_rows(spark: SparkSession, table: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The row that the latest batch stored for each key."""
    rows = read_batches(spark, table, schema)
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row")).select(*keys, "row.*")


def start(rows: DataFrame, table: str, handle: Callable[[DataFrame, int], None], mode: str, trigger: dict | None):
    """Start a stream that hands each batch and its number to ``handle``."""
    stream = rows.writeStream.outputMode(mode).option("checkpointLocation", os.path.join(table, "_checkpoint"))
    return stream.foreachBatch(handle).trigger(**(trigger or {"availableNow": True})).start()


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
