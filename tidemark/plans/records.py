"""Record conversion: nested party records to CSV, JSON and XML; catalog XML field
extraction; and columnar snapshots of the collection tables.

Party records nest a party's zone and the zone's country.  CSV gets the
flattened leaves, JSON a fixed projected shape that keeps NULL fields, and
XML the nested record whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.nested import extract_fields, flatten_nested, leaf_rows, project_nested
from tidemark.session import scratch_path
from tidemark.sources.files import read_jdbc, read_xml_elements
from tidemark.sources.sinks import write_csv, write_json, write_parquet, write_xml
from tidemark.sources.tables import COLLECTION_TABLES, Tables

# Declared column types of the collection tables.
COLLECTION_SCHEMAS = {
    "procesos": [("id", "bigint"), ("acreedor", "bigint"), ("deudorpos", "bigint"), ("remitente", "bigint"),
                 ("receptor", "bigint"), ("fecradicac", "date"), ("fechainic", "date"), ("cerrado", "boolean")],
    "datosloc": [("id", "bigint"), ("nombre", "string"), ("zona", "bigint")],
    "zonas": [("id", "bigint"), ("pais", "bigint")],
    "paises": [("id", "bigint"), ("nombre_es", "string")],
    "empresas": [("id", "bigint"), ("notas_conf", "string")],
    "componentes": [("id", "bigint"), ("proceso", "bigint"), ("tipo", "bigint"), ("divisa", "bigint"),
                    ("monto", "decimal(18,6)"), ("fecha", "date")],
    "tiposcomp": [("id", "bigint"), ("nombre_es", "string")],
    "divisas": [("id", "bigint"), ("nombre_es", "string")],
    "bitacora": [("proceso", "bigint"), ("estado", "bigint"), ("fecha", "date")],
    "estados": [("id", "bigint"), ("nombre_es", "string"), ("clase_es", "string")],
}
# Column used to split each table into parallel read ranges.
RANGE_COLUMNS = {name: ("proceso" if name == "bitacora" else "id") for name in COLLECTION_TABLES}

PARTY_JSON_SHAPE = {
    "id": "id",
    "nombre": "nombre",
    "ubicacion": {"zona_id": "zona.id", "pais": {"id": "zona.pais.id", "nombre": "zona.pais.nombre_es"}},
}

CATALOG_ALIASES = {"id": ["id", "codigo", "code"], "nombre": ["nombre", "name", "nombre_es", "titulo", "title"]}

PARTY_ALIASES = {"id": ["id"], "nombre": ["nombre", "name"]}


def party_records(t: Tables) -> DataFrame:
    """One nested record per party: ``{id, nombre, zona: {id, pais: {id, nombre_es}}}``.

    ``zona`` is NULL when the party's zone is NULL or unknown, ``pais`` when
    the zone's country is.  Left joins keep every party.
    """
    p = t.paises.select(F.col("id").alias("p_id"), F.col("nombre_es").alias("p_name"))
    z = t.zonas.select(F.col("id").alias("z_id"), F.col("pais").alias("z_pais"))
    zc = z.join(p, z.z_pais == p.p_id, "left").select(
        "z_id", F.when(F.col("p_id").isNotNull(),
                       F.struct(F.col("p_id").alias("id"), F.col("p_name").alias("nombre_es"))).alias("pais"))
    d = t.datosloc.select("id", "nombre", "zona")
    return (d.join(zc, d.zona == zc.z_id, "left")
             .select("id", "nombre",
                     F.when(F.col("z_id").isNotNull(), F.struct(F.col("z_id").alias("id"), "pais")).alias("zona")))


def flatten_party_records(records: DataFrame) -> DataFrame:
    return flatten_nested(records, sep="_", sort_columns=True)


def project_party_records(records: DataFrame) -> DataFrame:
    return project_nested(records, PARTY_JSON_SHAPE)


def convert_records(records: DataFrame, dest: str) -> DataFrame:
    """Write the records as CSV (flattened), JSON (projected) and XML (whole) under ``dest``.

    The records are persisted for the three writes and released after.
    Returns ``(formato, ruta, filas)`` with the row counts read back.
    """
    spark = records.sparkSession
    records = records.persist()
    try:
        out_csv, out_json, out_xml = (os.path.join(dest, x) for x in ("csv", "json", "xml"))
        write_csv(flatten_party_records(records), out_csv, header=True)
        write_json(project_party_records(records), out_json)
        write_xml(records, out_xml, root_tag="partes", row_tag="parte")
    finally:
        records.unpersist()
    counts = [
        ("csv", out_csv, spark.read.option("header", "true").option("multiLine", "true").csv(out_csv).count()),
        ("json", out_json, spark.read.json(out_json).count()),
        ("xml", out_xml, spark.read.option("rowTag", "parte").xml(out_xml).count()),
    ]
    return spark.createDataFrame(counts, "formato string, ruta string, filas bigint")


def extract_catalog(spark: SparkSession, path: str, row_tag: str,
                    aliases: dict[str, Sequence[str]] = CATALOG_ALIASES) -> DataFrame:
    """Catalog records from XML documents: fields found by alias, ids from attributes first."""
    return extract_fields(read_xml_elements(spark, path, row_tag), aliases, id_field="id")


def convert_xml_parties(spark: SparkSession, path: str, dest: str, row_tag: str = "parte") -> DataFrame:
    """Party records (``id, nombre``) from XML of any layout, written as JSON and as CSV with a header under ``dest``.

    The documents are parsed once; the CSV and the result come from the written JSON.
    """
    as_json = os.path.join(dest, "json")
    write_json(extract_catalog(spark, path, row_tag, PARTY_ALIASES), as_json)
    records = spark.read.schema("id string, nombre string").json(as_json)
    write_csv(records, os.path.join(dest, "csv"), header=True)
    return records


def party_histories(t: Tables) -> DataFrame:
    """One nested record per party: ``{id, nombre, casos: [{id, cerrado, bitacora: [{estado, fecha}]}]}``.

    ``casos`` are the cases that the party owes, by id, each with its status log by
    date, undated rows last, then status.  Parties without cases and cases without log rows have empty lists.
    """
    entry = F.struct(F.col("fecha").isNull().alias("undated"), "fecha", "estado")
    log = t.bitacora.groupBy("proceso").agg(F.array_sort(F.collect_list(entry)).alias("log"))
    log = log.select("proceso", F.transform("log", lambda e: F.struct(e["estado"].alias("estado"), e["fecha"].alias("fecha"))).alias("bitacora"))
    cases = t.procesos.select("id", "deudorpos", "cerrado").join(log, F.col("id") == log.proceso, "left")
    case = F.struct("id", "cerrado", F.coalesce("bitacora", F.array()).alias("bitacora"))
    owed = cases.groupBy("deudorpos").agg(F.sort_array(F.collect_list(case)).alias("casos"))
    return (t.datosloc.select("id", "nombre").join(owed, F.col("id") == owed.deudorpos, "left")
             .select("id", "nombre", F.coalesce("casos", F.array()).alias("casos")))


def convert_party_histories(records: DataFrame, dest: str) -> DataFrame:
    """Write nested records as JSON (NULL fields kept) and XML under ``dest``; returns their leaves as path and value rows.

    The records are built once: the other outputs come from the written JSON.
    """
    as_json = os.path.join(dest, "json")
    write_json(records, as_json)
    records = records.sparkSession.read.schema(records.schema).json(as_json)
    write_xml(records, os.path.join(dest, "xml"), root_tag="partes", row_tag="parte")
    return leaf_rows(records, "id")


def parquet_reader(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """Read a collection table from a folder of Parquet files with its declared types."""
    def read(name: str) -> DataFrame:
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        return _declared(df, name)
    return read


def jdbc_reader(spark: SparkSession, url: str, properties: dict | None = None,
                num_partitions: int = 8) -> Callable[[str], DataFrame]:
    """Read a collection table from a database in parallel ranges of its id."""
    def read(name: str) -> DataFrame:
        df = read_jdbc(spark, url, name, RANGE_COLUMNS[name], num_partitions, properties)
        return _declared(df, name)
    return read


def _declared(df: DataFrame, name: str) -> DataFrame:
    cols = COLLECTION_SCHEMAS[name]
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{lower[n.lower()]}`").cast(t).alias(n) for n, t in cols])


def snapshot_tables(read: Callable[[str], DataFrame], dest: str,
                    names: Sequence[str] = COLLECTION_TABLES) -> DataFrame:
    """Copy each table to ``dest/<name>`` as Parquet, replacing earlier copies, and check counts.

    The source is counted, the table written, and the written copy counted
    from the files; a mismatch fails the job.
    """
    spark = None
    rows = []
    for name in names:
        df = read(name)
        spark = df.sparkSession
        path = os.path.join(dest, name)
        source_rows = df.count()
        write_parquet(df, path)
        written = spark.read.parquet(path).count()
        if written != source_rows:
            raise RuntimeError(f"{name}: wrote {written} rows, source had {source_rows}")
        rows.append((name, written))
    return spark.createDataFrame(rows, "tabla string, filas bigint")


# --------------------------------------------- entry points over a folder

def run_flatten_nested_records(spark, folder):
    return flatten_party_records(party_records(Tables(spark, folder)))


def run_project_nested_records(spark, folder):
    return project_party_records(party_records(Tables(spark, folder)))


def run_convert_party_records(spark, folder):
    return convert_records(party_records(Tables(spark, folder)), scratch_path(spark, "party-records"))


def run_convert_party_histories(spark, folder):
    return convert_party_histories(party_histories(Tables(spark, folder)), scratch_path(spark, "party-histories"))


def run_snapshot_collection_tables(spark, folder):
    return snapshot_tables(parquet_reader(spark, folder), scratch_path(spark, "collection-snapshot"))
