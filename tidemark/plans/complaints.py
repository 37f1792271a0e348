"""Consumer-complaints jobs: all-text staging, cleaning steps and a star schema.

The export is read as text (every column a nullable string).  The star
schema has product and channel dimensions with dense surrogate ids, a fact
table keyed by complaint id, and a product-by-channel count table.  Rows
whose complaint id is NULL or shared by rows that differ are quarantined
before anything is written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning as C
from tidemark.operators.identifiers import with_row_index
from tidemark.operators.relational import if_small
from tidemark.operators.profiling import q
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources.files import all_text, read_table_text
from tidemark.sources.tables import over_all_cores
from tidemark.sources.sinks import write_parquet

BOOLEAN_COLUMNS = ["timely_response", "consumer_disputed"]
DATE_COLUMNS = ["date_received", "date_sent_to_company"]
NUMERIC_COLUMNS = ["zip_code", "complaint_id"]

PRODUCT_CANDIDATES = ["product", "product_name"]
CHANNEL_CANDIDATES = ["submitted_via"]

STAR_TABLES = ("dim_product", "dim_channel", "fact_complaint", "agg_complaints_by_product_channel",
               "quarantine_complaint", "complaint_key_check")


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "complaints.parquet"))


def read_complaints_text(spark: SparkSession, folder: str) -> DataFrame:
    """All-text complaints with the reader's default null tokens as NULL."""
    return read_table_text(spark, os.path.join(folder, "complaints.parquet"))


def standardized_names(df: DataFrame) -> DataFrame:
    return C.name_mapping(df, C.standardize_name).withColumnRenamed("nuevo", "estandar")


def sql_safe_column_names(df: DataFrame) -> DataFrame:
    return C.name_mapping(df, C.sql_safe_name).withColumnRenamed("nuevo", "seguro")


def staging(text: DataFrame) -> DataFrame:
    """All-text rows with database-safe names, product and channel resolved.

    Fails naming the column when no product column (``product`` or
    ``product_name``) or no ``submitted_via`` column exists.
    """
    df = C.sql_safe_names(text)
    product = next((c for c in PRODUCT_CANDIDATES if c in df.columns), None)
    if product is None:
        raise ValueError("complaints need a product column: " + " or ".join(PRODUCT_CANDIDATES))
    if CHANNEL_CANDIDATES[0] not in df.columns:
        raise ValueError("complaints need the column " + CHANNEL_CANDIDATES[0])
    date_col = F.col("date_received") if "date_received" in df.columns else F.lit(None).cast("string")
    if "complaint_id" not in df.columns:
        # Without a source key, distinct rows are numbered 1..n as text keys.
        distinct = df.dropDuplicates()
        df = with_row_index(distinct, distinct.columns, "__n").withColumn(
            "complaint_id", F.col("__n").cast("string")).drop("__n")
    return df.select("*", q(product).alias("__product"), q(CHANNEL_CANDIDATES[0]).alias("__channel"),
                     F.col("complaint_id").alias("__id"), date_col.alias("__date"))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row, so rows can be compared without moving their texts; NULL and empty differ."""
    return F.sha2(F.to_json(F.struct(*[q(c) for c in df.columns])), 256)


def key_check(df: DataFrame, key: str = "complaint_id") -> DataFrame:
    """Complaint ids that are NULL or repeated: rows, distinct row variants, conflict flag.

    Rows are first collapsed to distinct whole rows with counts, so a hot id
    costs one row per variant in the second aggregation.
    """
    variants = (df.select(q(key).alias("complaint_id"), row_digest(df).alias("__row"))
                  .groupBy("complaint_id", "__row").agg(F.count(F.lit(1)).alias("__n")))
    per_id = variants.groupBy("complaint_id").agg(
        F.sum("__n").alias("filas"), F.count(F.lit(1)).alias("variantes"))
    return (per_id.filter(F.col("complaint_id").isNull() | (F.col("filas") > 1))
                  .select("complaint_id", "filas", "variantes",
                          (F.col("complaint_id").isNull() | (F.col("variantes") > 1)).alias("conflicto")))


def loadable_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to load, quarantined rows): exact repeats once; NULL or conflicting ids quarantined.

    Rows to load carry the fact's columns only.  Ids meet row digests, never
    narratives; only quarantined rows are compared in full.
    """
    fields = ["__product", "__channel", "__date"]
    per_id = (staged.select("__id", F.struct(*fields).alias("__fact"), row_digest(staged).alias("__row"))
                    .groupBy("__id").agg(F.min("__row").alias("lo"), F.max("__row").alias("hi"), F.min("__fact").alias("__fact")))
    good = F.col("__id").isNotNull() & (F.col("lo") == F.col("hi"))
    bad = per_id.filter(~good).select(F.col("__id").alias("__bad"))
    quarantined = staged.join(bad, F.col("__id").eqNullSafe(F.col("__bad")), "left_semi").dropDuplicates()
    return per_id.filter(good).select("__id", "__fact.*"), quarantined


def dimension(staged: DataFrame, column: str) -> DataFrame:
    """``(id, name)`` for distinct non-NULL names, ids 1..n in name order."""
    names = staged.select(F.col(column).alias("name")).filter(F.col("name").isNotNull()).distinct()
    return with_row_index(names, ["name"], "id").select("id", "name")


def complaint_dimensions(staged: DataFrame) -> DataFrame:
    p = dimension(staged, "__product").select(F.lit("product").alias("dimension"), "id", "name")
    c = dimension(staged, "__channel").select(F.lit("channel").alias("dimension"), "id", "name")
    return p.unionByName(c)


def fact_rows(loaded: DataFrame, dim_product: DataFrame, dim_channel: DataFrame) -> DataFrame:
    dp = dim_product.select(F.col("name").alias("__pn"), F.col("id").alias("product_id"))
    dc = dim_channel.select(F.col("name").alias("__cn"), F.col("id").alias("channel_id"))
    return (loaded.join(if_small(dp), loaded["__product"] == dp["__pn"], "left")
                  .join(if_small(dc), loaded["__channel"] == dc["__cn"], "left")
                  .select(F.col("__id").alias("complaint_id"), "product_id", "channel_id",
                          F.col("__date").alias("date_received")))


def aggregate_fact(fact: DataFrame, dim_product: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Counts by product and channel with ids and names; NULL keys left out."""
    counts = (fact.filter(F.col("product_id").isNotNull() & F.col("channel_id").isNotNull())
                  .groupBy("product_id", "channel_id").agg(F.count(F.lit(1)).alias("complaints_count")))
    dp = dim_product.select(F.col("id").alias("product_id"), F.col("name").alias("product"))
    dc = dim_channel.select(F.col("id").alias("channel_id"), F.col("name").alias("channel"))
    return (counts.join(dp, "product_id").join(dc, "channel_id")
                  .select("product_id", "product", "channel_id", "channel", "complaints_count"))


def load_star_schema(text: DataFrame, dest: str) -> DataFrame:
    """Stage, check keys, then write dimensions, fact, aggregate and quarantine under ``dest``.

    Every table is replaced.  Dimensions and the checked fact are written
    (and re-read) before the aggregate, so each later step reads stored
    tables instead of recomputing the lineage.  Returns the stored aggregate.
    """
    staged = staging(text)
    spark = text.sparkSession
    # The key check is the first table written, so it completes before any
    # load table; the ids it flags as conflicting are the ones quarantined.
    safe = C.sql_safe_names(text)
    if "complaint_id" in safe.columns:
        checked = key_check(safe)
    else:
        checked = spark.createDataFrame([], "complaint_id string, filas bigint, variantes bigint, conflicto boolean")
    write_parquet(checked, os.path.join(dest, "complaint_key_check"))
    loaded, quarantined = loadable_rows(staged)
    write_parquet(dimension(staged, "__product"), os.path.join(dest, "dim_product"))
    write_parquet(dimension(staged, "__channel"), os.path.join(dest, "dim_channel"))
    dim_product = spark.read.parquet(os.path.join(dest, "dim_product"))
    dim_channel = spark.read.parquet(os.path.join(dest, "dim_channel"))
    write_parquet(quarantined.drop("__product", "__channel", "__id", "__date"),
                  os.path.join(dest, "quarantine_complaint"))
    write_parquet(fact_rows(loaded, dim_product, dim_channel), os.path.join(dest, "fact_complaint"))
    fact = spark.read.parquet(os.path.join(dest, "fact_complaint"))
    write_parquet(aggregate_fact(fact, dim_product, dim_channel),
                  os.path.join(dest, "agg_complaints_by_product_channel"))
    return spark.read.parquet(os.path.join(dest, "agg_complaints_by_product_channel"))


def auto_clean(text: DataFrame, max_null: float = 0.5, factor: float = 1.5) -> DataFrame:
    """Schema-agnostic cleaning of an all-text export.

    Steps, in order (each statistic is taken over the rows the step before
    left): standardised names, inferred types, cleaner null tokens in text
    columns, sparse columns dropped, numeric NULLs filled with medians,
    exact duplicates removed, categories normalised, numeric outliers capped
    at the Tukey fences.  Duplicates can reappear after categories are
    normalised, as the step order implies.  Id columns (``id``, ``*_id``) are
    neither filled nor capped: a NULL id stays NULL.
    """
    df = C.standardize_names(text)
    df = C.apply_types(df, C.infer_type_plan(df))
    # Each later statistic reads the typed rows: write them once to the
    # shared checkpoint folder rather than re-parsing text per step.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    df = C.normalize_nulls(df, C.CLEANER_NULL_TOKENS)
    df, _ = C.drop_sparse_columns(df, max_null)
    ids = [c for c in df.columns if c == "id" or c.endswith("_id")]
    df = C.impute_median(df, exclude=ids)
    df = C.drop_exact_duplicates(df)
    df = C.normalize_categories(df)
    return C.cap_iqr(df, factor=factor, exclude=ids)


# --------------------------------------------- entry points over a folder

def run_read_complaints_text(spark, folder):
    return read_complaints_text(spark, folder)


def run_standardize_column_names(spark, folder):
    return standardized_names(raw(spark, folder))


def run_sql_safe_column_names(spark, folder):
    return sql_safe_column_names(raw(spark, folder))


def run_normalize_null_tokens(spark, folder):
    return C.normalize_nulls(all_text(raw(spark, folder)), C.CLEANER_NULL_TOKENS)


def run_coerce_numeric(spark, folder):
    return C.coerce_numeric(all_text(raw(spark, folder)), NUMERIC_COLUMNS, decimal_comma=True)


def run_promote_numeric(spark, folder):
    return C.promotion_plan(over_all_cores(read_complaints_text(spark, folder)))


def run_infer_column_types(spark, folder):
    return C.infer_types(C.standardize_names(over_all_cores(read_complaints_text(spark, folder))))


def run_parse_booleans(spark, folder):
    return C.parse_booleans(all_text(raw(spark, folder)), BOOLEAN_COLUMNS)


def run_parse_dates(spark, folder):
    return C.parse_dates(over_all_cores(all_text(raw(spark, folder))), DATE_COLUMNS)[0]


def run_drop_sparse_columns(spark, folder):
    return C.sparse_column_report(C.normalize_nulls(read_complaints_text(spark, folder), C.CLEANER_NULL_TOKENS))


def run_drop_exact_duplicates(spark, folder):
    return C.drop_exact_duplicates(all_text(raw(spark, folder)))


def run_normalize_categories(spark, folder):
    return C.normalize_categories(all_text(raw(spark, folder)))


def run_auto_clean_complaints(spark, folder):
    return auto_clean(over_all_cores(read_complaints_text(spark, folder)))


def run_complaint_key_check(spark, folder):
    return key_check(all_text(raw(spark, folder)))


def run_complaint_dimensions(spark, folder):
    return complaint_dimensions(staging(read_complaints_text(spark, folder)))


def run_complaint_fact(spark, folder):
    staged = staging(read_complaints_text(spark, folder))
    loaded, _ = loadable_rows(staged)
    dp = dimension(staged, "__product")
    dc = dimension(staged, "__channel")
    return fact_rows(loaded, dp, dc)


def run_load_complaints_star_schema(spark, folder):
    return load_star_schema(read_complaints_text(spark, folder), scratch_path(spark, "complaints-star"))


# --- Expected-result SQL (DuckDB) used by the tests to check the jobs above. ---

_COLS = ["date_received", "product", "sub_product", "issue", "consumer_complaint_narrative", "company", "state",
         "zip_code", "submitted_via", "date_sent_to_company", "company_response_to_consumer", "timely_response",
         "consumer_disputed", "complaint_id"]
_READER = ", ".join("'" + t.replace("'", "''") + "'" for t in C.READER_NULL_TOKENS)
_CLEANER = ", ".join("'" + t + "'" for t in C.CLEANER_NULL_TOKENS)
# Unicode white space, as a regular-expression class.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
_NUMBER = C.NUMBER_PATTERN


def _strip_sql(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number_sql(e: str) -> str:
    s = _strip_sql(e)
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN CAST({s} AS DOUBLE) END"


READ_COMPLAINTS_TEXT_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_READER}) THEN NULL ELSE {c} END AS {c}" for c in _COLS) + " FROM complaints"

NORMALIZE_NULL_TOKENS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_CLEANER}) THEN NULL ELSE {c} END AS {c}" for c in _COLS) + " FROM complaints"

COERCE_NUMERIC_SQL = "SELECT " + ", ".join(
    (_number_sql(f"replace({c}, ',', '.')") + f" AS {c}") if c in NUMERIC_COLUMNS else c for c in _COLS
) + " FROM complaints"

PARSE_BOOLEANS_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN lower({c}) IN ('yes', 'y', 'true', 'si', 'sí', '1') THEN true "
     f"WHEN lower({c}) IN ('no', 'n', 'false', '0') THEN false END AS {c}") if c in BOOLEAN_COLUMNS else c
    for c in _COLS) + " FROM complaints"

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM complaints"

NORMALIZE_CATEGORIES_SQL = "SELECT " + ", ".join(
    f"""CASE lower({_strip_sql(c)}) WHEN 'm' THEN 'male' WHEN 'masculino' THEN 'male'
        WHEN 'f' THEN 'female' WHEN 'femenino' THEN 'female' ELSE lower({_strip_sql(c)}) END AS {c}"""
    for c in _COLS) + " FROM complaints"

COMPLAINT_KEY_CHECK_SQL = """
SELECT complaint_id, SUM(n)::BIGINT AS filas, COUNT(*) AS variantes,
       complaint_id IS NULL OR COUNT(*) > 1 AS conflicto
FROM (SELECT *, COUNT(*) AS n FROM complaints GROUP BY ALL)
GROUP BY complaint_id
HAVING complaint_id IS NULL OR SUM(n) > 1
"""

PROMOTE_NUMERIC_SQL = "WITH t AS (" + READ_COMPLAINTS_TEXT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS columna,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({_number_sql(c)}) IS NULL) = 0 AND COUNT({c}) > 0 AS promovida,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({_number_sql(c)}) IS NULL) AS no_numericos
FROM t""" for c in _COLS)

DROP_SPARSE_COLUMNS_SQL = "WITH t AS (" + READ_COMPLAINTS_TEXT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS columna,
       CAST(COUNT(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_CLEANER})) AS DOUBLE) / COUNT(*) AS proporcion_nulos,
       CAST(COUNT(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_CLEANER})) AS DOUBLE) / COUNT(*) > 0.5 AS eliminada
FROM t""" for c in _COLS)
