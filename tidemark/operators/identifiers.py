"""Row numbering and repeatable splits without single-task stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str = "id", start: int = 1,
                   partitions: int | None = None, group: str | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, gap-free.

    The rows are range-partitioned on the order, numbered inside each
    partition, and shifted by the row count of all earlier partitions (a
    table with one row per partition).  No stage holds all rows in one task.
    The ranged rows are checkpointed to the shared checkpoint folder so the
    partition numbering is fixed before it is counted and used.

    With ``group`` numbering restarts at ``start`` inside each group value;
    the rows of one group may then span several partitions.
    """
    checkpoint_root(df.sparkSession)
    keys = ([group] if group else []) + list(order_by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("__pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    part = ["__pid"] + ([group] if group else [])
    local = ranged.withColumn("__rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order_by)))
    counts = ranged.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        w = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    out = local.join(offsets, part)
    return out.withColumn(name, (F.col("__off") + F.col("__rn") + F.lit(start - 1)).cast("bigint")) \
              .drop("__pid", "__rn", "__off")


def split_fraction(keys: Sequence[Column], seed: int) -> Column:
    """A repeatable uniform number in [0, 1) from the key and the seed.

    The MD5 of ``seed|key...`` depends only on the values, never on
    partitioning or row order, so reruns and other engines agree.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 13)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(16 ** 13))


def train_test_split(df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = 42,
                     name: str = "conjunto") -> DataFrame:
    """Label each row ``train`` or ``test`` from a hash of its key and the seed."""
    u = split_fraction([F.col(k) for k in keys], seed)
    return df.withColumn(name, F.when(u < F.lit(test_size), F.lit("test")).otherwise(F.lit("train")))


def sample_rows(df: DataFrame, n: int, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all when fewer), chosen by a hash of the key and the seed.

    The choice depends only on key values, so it repeats across runs and
    partitionings; it is a top-``n`` by hash, computed per partition first.
    """
    u = split_fraction([F.col(k) for k in keys], seed)
    return df.select("*", u.alias("__u")).orderBy("__u", *keys).limit(n).drop("__u")


def running_sum(df: DataFrame, group: str, order_by: str, value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` in ``order_by`` order within each ``group``, inclusive.

    Rows are range-partitioned on (group, order) and summed inside each
    partition, and each partition adds the totals of the earlier partitions
    of the same group (a table of one row per group and partition), so a
    group with very many rows spans many tasks; the ranged rows are
    checkpointed so the partition numbering is fixed.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, group, order_by)
                .withColumn("__pid", F.spark_partition_id())).checkpoint(eager=True)
    w = (Window.partitionBy("__pid", group).orderBy(order_by)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__local", F.sum(value).over(w))
    totals = ranged.groupBy(group, "__pid").agg(F.sum(value).alias("__t"))
    ow = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "__pid", F.coalesce(F.sum("__t").over(ow), F.lit(0)).alias("__off"))
    return (local.join(offsets, [group, "__pid"])
                 .withColumn(name, F.col("__off") + F.col("__local"))
                 .drop("__pid", "__local", "__off"))


def with_next_row(df: DataFrame, group: str, order_by: Sequence[str], columns: Sequence[str], name: str = "next",
                  partitions: int | None = None) -> DataFrame:
    """Add the struct ``name`` with ``columns`` of the following row in the same ``group``; NULL on a group's last row.

    Rows are range-partitioned on (group, order).  Inside a partition a window
    finds the following row; a partition's last row takes the first row of the next
    partition that has any (a table with one row per partition).  So a group with
    very many rows spans many tasks.  ``group`` and the order columns must not be NULL.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, *order_by).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    after = F.struct(*columns)
    local = ranged.withColumn(name, F.lead(after).over(Window.partitionBy("__pid", group).orderBy(*order_by)))
    first = ranged.groupBy("__pid").agg(F.min(F.struct(group, *order_by, after.alias("after"))).alias("first"))
    edges = first.select("__pid", F.lead("first").over(Window.orderBy("__pid")).alias("__edge"))
    across = F.when(F.col(f"__edge.{group}") == F.col(group), F.col("__edge.after"))
    return local.join(edges, "__pid").withColumn(name, F.coalesce(name, across)).drop("__pid", "__edge")
