"""Loading named Parquet tables from a folder."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The ten tables of the debt-collection schema.
COLLECTION_TABLES = (
    "procesos", "datosloc", "zonas", "paises", "empresas",
    "componentes", "tiposcomp", "divisas", "bitacora", "estados",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned lazily by Catalyst."""
    path = os.path.join(folder, f"{name}.parquet")
    return spark.read.parquet(path)


def over_all_cores(df: DataFrame) -> DataFrame:
    """Deal a table that was just read over all cores, if its files make fewer tasks than there are cores.

    For jobs that expand every row many times.  Give it a plain read: the tasks
    of any other plan are only known by running its shuffles.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


class Tables:
    """Lazy, cached access to the tables of one folder by attribute or key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """Wrap already built DataFrames (tests, upstream jobs) as ``Tables``."""
    t = Tables(spark, "")
    t._frames.update(frames)
    return t
