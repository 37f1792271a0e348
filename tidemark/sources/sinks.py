"""Distributed writers: CSV, Parquet, JSON Lines, XML, grouped XML, text and JDBC.

Every writer replaces its target (``mode('overwrite')``) and writes in
parallel, one file per partition, except where a single document is the
point (a text report), in which case the already small result is brought to
one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _decimals_and_dates_as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(F.col(f"`{f.name}`").cast("string").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = True,
              columns: Sequence[str] | None = None, sort_columns: bool = False) -> None:
    """UTF-8 CSV; NULL as empty; quotes escaped by doubling; no whitespace trimming."""
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    elif sort_columns:
        df = df.select(*[F.col(f"`{c}`") for c in sorted(df.columns)])
    (df.write.mode("overwrite")
       .option("header", str(header).lower())
       .option("escape", '"')
       .option("encoding", "UTF-8")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", "")
       .csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Typed columnar copy, replacing any earlier one."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_json(df: DataFrame, path: str, decimals_as_text: bool = True) -> None:
    """One JSON object per row; NULL fields kept; non-ASCII written as UTF-8.

    Decimals and dates are written as strings so no precision is lost.
    """
    if decimals_as_text:
        df = _decimals_and_dates_as_text(df)
    (df.write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .option("encoding", "UTF-8")
       .json(path))


def _with_items(dtype: T.DataType, value: Column) -> Column:
    """Lists at any depth become structs with their members under ``item``."""
    if isinstance(dtype, T.ArrayType):
        return F.when(value.isNotNull(), F.struct(F.transform(value, lambda x: _with_items(dtype.elementType, x)).alias("item")))
    if isinstance(dtype, T.StructType):
        fields = [_with_items(f.dataType, value.getField(f.name)).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def write_xml(df: DataFrame, path: str, root_tag: str = "rows", row_tag: str = "row",
              tags: dict[str, str] | None = None) -> None:
    """One element per row under ``root_tag``; NULL becomes an empty element.

    List members become ``item`` children, at any depth; ``tags`` renames
    columns to element names (for example ASCII tags for accented headers).
    """
    tags = tags or {}
    cols = [_with_items(f.dataType, F.col(f"`{f.name}`")).alias(tags.get(f.name, f.name)) for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite")
       .option("rootTag", root_tag).option("rowTag", row_tag)
       .option("nullValue", "")
       .xml(path))


def write_grouped_xml(df: DataFrame, path: str, parent_key: str, parent_tag: str,
                      child_tag: str, child_attrs: Sequence[str], root_tag: str = "root",
                      parent_attr: str | None = None) -> None:
    """One element per group with attribute-only children, e.g.
    ``<pais nombre="X"><tipo nombre="A" cnt="3"/></pais>``.

    Children are sorted inside each group; NULL attributes print empty.
    """
    parent_attr = parent_attr or parent_key
    child = F.struct(*[F.coalesce(F.col(a).cast("string"), F.lit("")).alias(f"_{a}") for a in child_attrs])
    grouped = (df.groupBy(parent_key)
                 .agg(F.array_sort(F.collect_list(child)).alias(child_tag))
                 .select(F.coalesce(F.col(parent_key).cast("string"), F.lit("")).alias(f"_{parent_attr}"),
                         child_tag)
                 .orderBy(f"_{parent_attr}"))
    (grouped.write.mode("overwrite")
       .option("rootTag", root_tag).option("rowTag", parent_tag)
       .xml(path))


def write_text_report(df: DataFrame, path: str, section: str = "section",
                      position: str = "position", line: str = "line") -> None:
    """Write numbered report lines as one UTF-8 text document.

    Sections are separated by one blank line.  The input is a small report,
    so it is sorted into a single partition and written as one file.
    """
    first = df.agg(F.min(section)).collect()[0][0]
    blanks = (df.select(section).distinct()
                .filter(F.col(section) != F.lit(first))
                .select(section, F.lit(-1).alias(position), F.lit("").alias(line)))
    lines = df.select(section, position, line).unionByName(blanks)
    (lines.repartition(1).sortWithinPartitions(section, position)
          .select(line).write.mode("overwrite").text(path))


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
               properties: dict | None = None, column_types: str | None = None) -> None:
    """Replace a database table, inserting in batches from every partition."""
    w = (df.write.mode("overwrite").format("jdbc")
           .option("url", url).option("dbtable", table)
           .option("batchsize", str(batch_size)))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
