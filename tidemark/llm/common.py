"""Small helpers that several corpus operators share."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; NULL counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; NULL has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fix(df: DataFrame) -> DataFrame:
    """Cut lineage: store the rows in the session's shared checkpoint folder and read them from there.

    Shuffle files of the steps before go at once, as nothing reads them again.
    """
    checkpoint_root(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(FREE_SHUFFLES, before)


def inline_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A small table from driver values as a literal in the plan, without Python on the executors."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def long_array(values: Sequence[int]) -> Column:
    """An array literal of 64-bit integers."""
    return F.from_json(F.lit(json.dumps([int(v) for v in values])), "array<bigint>")


def range_index(key: Column, splitters: Sequence[int]) -> Column:
    """How many of the ascending ``splitters`` are at most ``key``, by binary search: 0 is the first range."""
    depth = max(1, math.ceil(math.log2(len(splitters) + 1)))
    last = 2 ** 63 - 1
    padded = long_array([*splitters, *[last] * (2 ** depth - 1 - len(splitters))])
    steps = F.array(*[F.lit(2 ** d) for d in reversed(range(depth))])
    return F.least(F.lit(len(splitters)), F.aggregate(
        steps, F.lit(0), lambda at, step: at + F.when(F.element_at(padded, at + step) <= key, step).otherwise(F.lit(0))))
