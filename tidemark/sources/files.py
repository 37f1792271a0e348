"""Readers: CSV (typed or all-text), JSON records, XML records and JDBC tables.

A multi-line JSON or XML document is read by one task, so scale comes from
many files (or JSON Lines).  The same holds for CSV unless ``multi_line`` is
off; JDBC reads split into parallel ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.cleaning import READER_NULL_TOKENS, normalize_nulls
from tidemark.operators.profiling import q


class SourceMissing(FileNotFoundError):
    """Raised when an input path does not exist."""


def _guard(read, path: str):
    try:
        return read()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise SourceMissing(f"input not found: {path}") from e
        raise


def all_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, names unchanged."""
    return df.select(*[q(c).cast("string").alias(c) for c in df.columns])


def read_csv_text(spark: SparkSession, path: str, null_tokens: Sequence[str] = READER_NULL_TOKENS,
                  schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """A headed CSV with every column as text; the given tokens become NULL.

    Spark's ``nullValue`` takes a single token, so the token list is applied
    as one projection after the read.  A missing path is a clear error.

    Values may hold line breaks, for which Spark reads each file in one task.
    Where none does, ``multi_line=False`` splits large files over many tasks.
    """
    def read():
        r = (spark.read.option("header", "true").option("inferSchema", "false")
             .option("escape", '"').option("multiLine", multi_line)
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
             .option("nullValue", None).option("emptyValue", ""))
        if schema is not None:
            r = r.schema(schema)
        return r.csv(path)
    df = _guard(read, path)
    return normalize_nulls(df, null_tokens, strip=False)


def read_csv_inferred(spark: SparkSession, path: str, null_tokens: Sequence[str] = READER_NULL_TOKENS,
                      multi_line: bool = True) -> DataFrame:
    """A headed CSV: read as text, null tokens removed (stripped), numeric columns promoted."""
    from tidemark.operators.cleaning import promote_numeric
    df = read_csv_text(spark, path, (), multi_line=multi_line)
    df = normalize_nulls(df, null_tokens, strip=True)
    return promote_numeric(df)[1]


def read_csv_columns(spark: SparkSession, path: str, wanted: Sequence[str], strict: bool = True,
                     multi_line: bool = True) -> DataFrame:
    """Only the named columns; strict mode fails naming every absent one, lenient skips them."""
    df = read_csv_text(spark, path, multi_line=multi_line)
    missing = [c for c in wanted if c not in df.columns]
    if missing and strict:
        raise ValueError("missing columns: " + ", ".join(missing))
    return df.select(*[q(c) for c in wanted if c in df.columns])


def read_table_text(spark: SparkSession, path: str,
                    null_tokens: Sequence[str] = READER_NULL_TOKENS) -> DataFrame:
    """A Parquet export read as all-text columns with reader null tokens as NULL."""
    df = _guard(lambda: spark.read.parquet(path), path)
    return normalize_nulls(all_text(df), null_tokens, strip=False)


def read_json_records(spark: SparkSession, path: str, key: str | None = None,
                      schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Records from a JSON document: a top-level array, or an object holding one under ``key``.

    Any other shape is an error.
    """
    if key is None:
        start = F.substring(F.ltrim(F.regexp_replace(F.substring("value", 1, 1000), r"^[\s\uFEFF]+", "")), 1, 1)
        if _guard(lambda: spark.read.text(path, wholetext=True), path).where(start != "[").limit(1).count():
            raise ValueError(f"{path}: not a JSON array of records")

    def read():
        r = spark.read.option("multiLine", multi_line)
        if schema is not None and key is None:
            r = r.schema(schema)
        return r.json(path)
    df = _guard(read, path)
    if key is None:
        if "_corrupt_record" in df.columns and len(df.columns) == 1:
            raise ValueError(f"{path}: not a JSON array of records")
        return df
    if key not in df.columns or not isinstance(df.schema[key].dataType, T.ArrayType):
        raise ValueError(f"{path}: expected an object holding a list under {key!r}")
    return df.select(F.inline(q(key)))


def read_xml_records(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """One row per ``row_tag`` element at any depth; values stay text; attributes appear as ``_name``."""
    return _guard(lambda: spark.read.option("rowTag", row_tag).option("inferSchema", "false")
                  .option("attributePrefix", "_").xml(path), path)


def read_xml_elements(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """The source text (column ``xml``) of every ``row_tag`` element at any depth, so that its children keep their order.

    Comments are left out.  Files are cut at the closing tags, so many tasks share a large document.  It must be
    in UTF-8.  Elements of this name may not hold each other, and a comment may not hold their closing tag.
    """
    close, attributes = f"</{row_tag}>", r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
    start = rf"<\Q{row_tag}\E(?=[\s/>]){attributes}"
    element = rf"{start}(?<=/)>|{start}(?<!/)>[\s\S]*?</\Q{row_tag}\E\s*>"
    pieces = _guard(lambda: spark.read.option("lineSep", close).text(path), path)
    found = pieces.select(F.explode(F.regexp_extract_all(F.concat("value", F.lit(close)), F.lit(element), F.lit(0))).alias("xml"))
    return found.select(F.regexp_replace("xml", r"<!--[\s\S]*?-->", "").alias("xml"))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None,
              bounds: tuple | None = None) -> DataFrame:
    """A database table read in parallel ranges of ``partition_column``.

    Bounds come from a ``min``/``max`` query unless given; rows outside them
    still land in the edge partitions, so nothing is lost.
    """
    opts = dict(properties or {})
    if partition_column is None:
        return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**opts).load()
    if bounds is None:
        b = (spark.read.format("jdbc").option("url", url).options(**opts)
             .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
             .load().first())
        bounds = (b[0], b[1])
    lo, hi = bounds
    if lo is None:
        return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**opts).load()
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1)).option("numPartitions", str(num_partitions))
            .options(**opts).load())
