"""Sharding: deal records into shards of nearly equal bytes by sampled splitters.

Records are ranged by a hash of their text, so equal texts stay together.
The splitters of the ranges are quantiles of a key sample in which a record's
chance grows with its size; a text copied very often gets a range of its own.
Only if such a text alone holds more bytes than a shard should, its range is
subdivided by record.  The ranges are then packed, the
largest first, into the shards, and every record gets a gapless slot in its
shard.  The driver sees one row per range, never a record.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import long_array, range_index, utf8_bytes
from tidemark.sources.tables import read_table

RECORD_OVERHEAD = 16


def sampled_splitters(df: DataFrame, key: str, size: str, total: int, ranges: int, per_range: int = 32) -> list[int]:
    """Ascending splitters that cut ``key`` into about ``ranges`` ranges of equal ``size``.

    A record is drawn with a chance proportional to its size, by a hash, so
    reruns draw the same.  About ``ranges * per_range`` keys are gathered.  A
    key that fills whole ranges gets a range of its own.
    """
    chance = F.col(size) * F.lit(ranges * per_range / max(total, 1))
    draw = F.pmod(F.xxhash64(F.col(key), F.col("__tie"), F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    keys = df.where(draw < chance).agg(F.sort_array(F.collect_list(key)).alias("k"))
    at = F.transform(F.sequence(F.lit(1), F.lit(ranges - 1)),
                     lambda i: F.element_at("k", (i * F.size("k") / F.lit(ranges)).cast("int") + 1))
    found = keys.select(F.when(F.size("k") > 0, at).otherwise(F.array().cast("array<bigint>")).alias("s")).first()["s"]
    alone = {b + 1 for a, b in zip(found, found[1:]) if a == b and b < 2 ** 63 - 1}
    return sorted({*found, *alone})


def pack(cells: list[tuple[int, int, int]], shards: int) -> dict[int, tuple[int, int]]:
    """Cells of (number, bytes, rows) to (shard, first slot), the largest to the emptiest shard."""
    heap = [(0, 0, s) for s in range(shards)]
    placed = {}
    for cell, size, rows in sorted(cells, key=lambda c: (-c[1], c[0])):
        load, slots, shard = heapq.heappop(heap)
        placed[cell] = (shard, slots)
        heapq.heappush(heap, (load + size, slots + rows, shard))
    return placed


def shard_records(df: DataFrame, shards: int, size: str, group: str, record: str,
                  ranges_per_shard: int = 32, range_bytes: int = 256 << 20) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    ``size`` is a column of positive sizes, ``group`` a 64-bit hash that equal
    texts share, ``record`` the column that tells records apart.  Shards come
    out nearly equal in bytes; equal texts share a shard unless they alone
    hold more than a shard's equal part of all bytes.  NULL records, repeated rows and an empty table
    are fine.  ``shard``, ``slot`` and names with two leading underscores are
    replaced if the input has them.
    """
    df = df.drop("shard", "slot").withColumn("__tie", F.xxhash64(F.col(record)))
    total = df.agg(F.coalesce(F.sum(size), F.lit(0)).alias("b")).first()["b"]
    ranges = max(ranges_per_shard * shards, -(-total // range_bytes))
    splitters = sampled_splitters(df, group, size, total, ranges)
    df = df.withColumn("__range", range_index(F.col(group), splitters))
    held = {r["__range"]: r["b"] for r in df.groupBy("__range").agg(F.sum(size).alias("b")).collect()}
    one_text = {r for r in range(1, len(splitters)) if splitters[r] - splitters[r - 1] == 1}
    pieces = [-(-held[r] // (total // ranges + 1)) if r in one_text and held.get(r, 0) > total / shards else 1
              for r in range(len(splitters) + 1)]
    first = [0]
    for p in pieces:
        first.append(first[-1] + p)
    place = F.col("__range") + F.lit(1)
    df = df.withColumn("__cell", F.element_at(long_array(first), place)
                       + F.pmod(F.col("__tie"), F.element_at(long_array(pieces), place)))
    sums = df.groupBy("__cell").agg(F.sum(size).alias("b"), F.count(F.lit(1)).alias("n")).collect()
    placed = pack([(r["__cell"], r["b"], r["n"]) for r in sums], shards)
    none = (0, 0)
    shard_of = long_array([placed.get(c, none)[0] for c in range(first[-1])])
    slot_of = long_array([placed.get(c, none)[1] for c in range(first[-1])])
    order = Window.partitionBy("__cell").orderBy(group, "__tie", record)
    cell = (F.col("__cell") + F.lit(1)).cast("int")
    return (df.withColumn("slot", F.row_number().over(order) - F.lit(1) + F.element_at(slot_of, cell))
              .withColumn("shard", F.element_at(shard_of, cell).cast("int"))
              .drop("__tie", "__range", "__cell"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Documents with ``size``, ``shard`` and ``slot``; a NULL text weighs its overhead only."""
    sized = (docs.withColumn("size", utf8_bytes(F.col("text")) + F.lit(RECORD_OVERHEAD))
                 .withColumn("__group", F.xxhash64("text")))
    return shard_records(sized, shards, "size", "__group", "doc_id").drop("__group")


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with a checksum of each text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (utf8_bytes(F.col("text")) + F.lit(RECORD_OVERHEAD)).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), F.xxhash64("text").alias("group_hash"))
    out = shard_records(docs, 40, "size", "group_hash", "doc_id")
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
