"""Streaming jobs over files that land in a folder.

Each job reads new files with a declared schema, keeps what it must
remember in Spark's checkpointed state store (so a restart resumes exactly
where it stopped), and stores the rows that every micro-batch changed in the
folder ``table`` (see :mod:`tidemark.streaming.batches`).  ``trigger`` defaults to
``availableNow`` (process what is there, then stop); pass e.g.
``{"processingTime": "1 minute"}`` to keep a job running.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import READER_NULL_TOKENS, normalize_nulls, sql_safe_names
from tidemark.operators.identifiers import with_row_index
from tidemark.plans.collections import PAID_STATUS
from tidemark.plans.complaints import CHANNEL_CANDIDATES, PRODUCT_CANDIDATES
from tidemark.streaming.batches import newest_rows, read_batches, run_to_completion, start, write_batch

BITACORA_SCHEMA = "proceso bigint, estado bigint, fecha date"
COMPLAINT_COLUMNS = ["date_received", "product", "sub_product", "issue", "consumer_complaint_narrative",
                     "company", "state", "zip_code", "submitted_via", "date_sent_to_company",
                     "company_response_to_consumer", "timely_response", "consumer_disputed", "complaint_id"]
COMPLAINTS_SCHEMA = ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS)

STATUS_SCHEMA = "proceso bigint, fecha date, estado bigint, n_entradas bigint"
AGENCY_SCHEMA = "receptor_id bigint, agencia string, procesos_cerrados_ok bigint"
COUNTS_SCHEMA = "product string, channel string, complaints_count bigint"
DIMENSION_SCHEMA = "id bigint, name string"
DIMENSIONS = ("product", "channel")


def _file_stream(spark: SparkSession, source: str, schema: str, fmt: str = "parquet",
                 max_files: int | None = None) -> DataFrame:
    r = spark.readStream.format(fmt).schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    if fmt == "csv":
        r = r.option("header", "true").option("multiLine", "true").option("escape", '"')
    return r.load(source)


def _keep(rows: DataFrame, table: str, trigger: dict | None):
    """Store the rows that each batch changes."""
    return start(rows, table, lambda batch, number: write_batch(batch, table, number), "update", trigger)


# ------------------------------------------------------- current case status

def current_status_stream(spark: SparkSession, source: str, table: str,
                          trigger: dict | None = None, max_files: int | None = None):
    """Keep ``(proceso, fecha, estado, n_entradas)`` current from a status-log stream.

    The state store keeps, per case, the latest dated (date, status) pair
    (the largest status id on a tie) and the count of all its rows; rows
    arriving late cannot replace a newer status because ``max`` keeps the
    newest.  Update mode hands each batch only the cases it changed.
    """
    log = _file_stream(spark, source, BITACORA_SCHEMA, max_files=max_files)
    latest = log.groupBy("proceso").agg(
        F.max(F.when(F.col("fecha").isNotNull(), F.struct("fecha", "estado"))).alias("last"),
        F.count(F.lit(1)).alias("n_entradas"))
    updates = latest.select("proceso", F.col("last.fecha").alias("fecha"), F.col("last.estado").alias("estado"),
                            "n_entradas")
    return _keep(updates, table, trigger)


def current_status_table(spark: SparkSession, table: str, estados: DataFrame) -> DataFrame:
    """The stored per-case status with names, for cases with a dated entry."""
    st = newest_rows(spark, table, STATUS_SCHEMA, ["proceso"]).filter(F.col("fecha").isNotNull())
    names = estados.select(F.col("id").alias("estado"), "nombre_es", "clase_es")
    return st.join(names, "estado", "left").select("proceso", "estado", "fecha", "nombre_es", "clase_es",
                                                   "n_entradas")


# ------------------------------------------------ paid cases per agency

def paid_cases_stream(spark: SparkSession, source: str, table: str,
                      procesos: DataFrame, empresas: DataFrame, estados: DataFrame,
                      status: str = PAID_STATUS, trigger: dict | None = None, max_files: int | None = None):
    """Running count of distinct paid-in-full cases per receiving agency.

    Paid rows are found with a stream-static join to the statuses; the state
    store remembers which cases were already counted (streaming
    de-duplication), so repeats and late copies never count twice; cases
    join the static case and agency tables, and counts are aggregated in
    update mode.
    """
    log = _file_stream(spark, source, BITACORA_SCHEMA, max_files=max_files)
    paid_ids = estados.filter(F.col("nombre_es") == F.lit(status)).select(F.col("id").alias("estado"))
    cases = log.join(paid_ids, "estado", "left_semi").select("proceso").dropDuplicates(["proceso"])
    ag = empresas.select(F.col("id").alias("receptor_id"), F.col("notas_conf").alias("agencia"))
    cp = procesos.select(F.col("id").alias("proceso"), F.col("receptor").alias("receptor_id"))
    counts = (cases.join(cp, "proceso").join(ag, "receptor_id")
                   .groupBy("receptor_id", "agencia").agg(F.count(F.lit(1)).alias("procesos_cerrados_ok")))
    return _keep(counts, table, trigger)


def paid_cases_table(spark: SparkSession, table: str) -> DataFrame:
    return newest_rows(spark, table, AGENCY_SCHEMA, ["receptor_id"])


# ------------------------------------------- complaint counts per product/channel

def staged_complaints(stream: DataFrame) -> DataFrame:
    """All-text rows: reader null tokens to NULL, safe names, product and channel resolved."""
    df = sql_safe_names(normalize_nulls(stream, READER_NULL_TOKENS))
    product = next((c for c in PRODUCT_CANDIDATES if c in df.columns), None)
    if product is None or CHANNEL_CANDIDATES[0] not in df.columns:
        raise ValueError("complaints need a product and a submitted_via column")
    return df.select(F.col(product).alias("product"), F.col(CHANNEL_CANDIDATES[0]).alias("channel"))


def complaint_counts_stream(spark: SparkSession, source: str, table: str,
                            fmt: str = "parquet", trigger: dict | None = None, max_files: int | None = None):
    """Running complaint counts per (product, channel) as export files arrive."""
    rows = staged_complaints(_file_stream(spark, source, COMPLAINTS_SCHEMA, fmt, max_files))
    counts = (rows.filter(F.col("product").isNotNull() & F.col("channel").isNotNull())
                  .groupBy("product", "channel").agg(F.count(F.lit(1)).alias("complaints_count")))
    return _keep(counts, table, trigger)


def complaint_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return newest_rows(spark, table, COUNTS_SCHEMA, ["product", "channel"])


# --------------------------------------------- incremental dimension merge

def merge_new_names(spark: SparkSession, table: str, names: DataFrame, number: int) -> None:
    """Give names not yet in the dimension the ids after the current maximum.

    Existing ids never change; the new ids continue 1..n without gaps.  A
    repeated batch sees only the batches before it and so gives the same ids again.
    """
    current = read_batches(spark, table, DIMENSION_SCHEMA, before=number)
    fresh = names.filter(F.col("name").isNotNull()).distinct().join(current.select("name"), "name", "left_anti")
    top = current.agg(F.max("id")).first()[0] or 0
    write_batch(with_row_index(fresh, ["name"], "id", start=top + 1).select("id", "name"), table, number)


def dimension_merge_stream(spark: SparkSession, source: str, tables: str,
                           fmt: str = "parquet", trigger: dict | None = None, max_files: int | None = None):
    """Merge every batch of complaints into the product and channel dimensions."""
    rows = staged_complaints(_file_stream(spark, source, COMPLAINTS_SCHEMA, fmt, max_files))

    def handle(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            for name in DIMENSIONS:
                merge_new_names(spark, os.path.join(tables, name), batch.select(F.col(name).alias("name")), number)
        finally:
            batch.unpersist()

    return start(rows, tables, handle, "append", trigger)


def dimension_tables(spark: SparkSession, tables: str) -> DataFrame:
    parts = [read_batches(spark, os.path.join(tables, name), DIMENSION_SCHEMA).select(F.lit(name).alias("dimension"), "id", "name")
             for name in DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


__all__ = ["current_status_stream", "current_status_table", "paid_cases_stream", "paid_cases_table",
           "complaint_counts_stream", "complaint_counts_table", "dimension_merge_stream", "dimension_tables",
           "run_to_completion"]


# --- Expected-result SQL (DuckDB): what each stream must equal once all files are in. ---

CURRENT_CASE_STATUS_SQL = """
WITH dated AS (
  SELECT proceso, MAX(fecha) AS fecha FROM bitacora WHERE fecha IS NOT NULL GROUP BY proceso),
latest AS (
  SELECT d.proceso, d.fecha, MAX(b.estado) AS estado
  FROM dated d JOIN bitacora b ON b.proceso = d.proceso AND b.fecha = d.fecha GROUP BY d.proceso, d.fecha),
counts AS (SELECT proceso, COUNT(*) AS n_entradas FROM bitacora GROUP BY proceso)
SELECT l.proceso, l.estado, l.fecha, e.nombre_es, e.clase_es, c.n_entradas
FROM latest l JOIN counts c ON c.proceso = l.proceso LEFT JOIN estados e ON e.id = l.estado
"""

PAID_CASES_BY_AGENCY_SQL = """
SELECT e.id AS receptor_id, e.notas_conf AS agencia, COUNT(*) AS procesos_cerrados_ok
FROM procesos c JOIN empresas e ON e.id = c.receptor
WHERE EXISTS (SELECT 1 FROM bitacora b JOIN estados s ON s.id = b.estado
              WHERE b.proceso = c.id AND s.nombre_es = 'Cerrado. OBLIGACION CANCELADA en su TOTALIDAD.')
GROUP BY e.id, e.notas_conf
"""

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in READER_NULL_TOKENS)

COMPLAINT_COUNTS_SQL = f"""
SELECT product, submitted_via AS channel, COUNT(*) AS complaints_count
FROM complaints
WHERE product IS NOT NULL AND product NOT IN ({_TOKENS})
  AND submitted_via IS NOT NULL AND submitted_via NOT IN ({_TOKENS})
GROUP BY product, submitted_via
"""
