import os

from pyspark.sql import functions as F

from tidemark.plans import collections as C
from tidemark.sources.tables import Tables
from tidemark.streaming import jobs as J
from tidemark.streaming.batches import newest_rows, read_batches, run_to_completion, write_batch


def _landing(scratch_dir):
    return [os.path.join(scratch_dir, x) for x in ("landing", "table")]


def test_status_upsert_resumes_and_ignores_late_rows(spark, scratch_dir):
    landing, table = _landing(scratch_dir)
    estados = spark.createDataFrame([(1, "A", "X"), (2, "B", "Y")], "id bigint, nombre_es string, clase_es string")
    first = spark.createDataFrame([(1, 1, "2020-01-05"), (1, 2, "2020-01-05"), (2, 1, None)],
                                  "proceso bigint, estado bigint, fecha string").withColumn("fecha", F.to_date("fecha"))
    first.write.mode("append").parquet(landing)
    run_to_completion(J.current_status_stream(spark, landing, table))
    late = spark.createDataFrame([(1, 1, "2019-12-31"), (2, 2, "2021-03-01"), (2, 1, None)],
                                 "proceso bigint, estado bigint, fecha string").withColumn("fecha", F.to_date("fecha"))
    late.write.mode("append").parquet(landing)
    run_to_completion(J.current_status_stream(spark, landing, table))
    got = {r.proceso: (r.estado, str(r.fecha), r.n_entradas) for r in J.current_status_table(spark, table, estados).collect()}
    assert got == {1: (2, "2020-01-05", 3), 2: (2, "2021-03-01", 3)}


def test_paid_stream_equals_batch(spark, sf0001, scratch_dir):
    landing, table = _landing(scratch_dir)
    t = Tables(spark, sf0001)
    log = t.bitacora
    half = (F.abs(F.xxhash64("proceso", "estado", "fecha")) % 2) == 0
    for part in (log.filter(half), log.filter(~half)):
        part.repartition(3).write.mode("append").parquet(landing)
        run_to_completion(J.paid_cases_stream(spark, landing, table, t.procesos, t.empresas, t.estados))
    got = J.paid_cases_table(spark, table)
    batch = C.paid_cases_by_agency(t)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_repeated_batch_replaces_itself(spark, scratch_dir):
    table, schema = os.path.join(scratch_dir, "t"), "k string, v bigint"
    assert newest_rows(spark, table, schema, ["k"]).count() == 0
    write_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), table, 9)
    for _ in range(2):
        write_batch(spark.createDataFrame([("a", 5)], schema), table, 10)
    assert sorted(newest_rows(spark, table, schema, ["k"]).collect()) == [("a", 5), ("b", 2)]


def test_dimension_merge_keeps_ids(spark, scratch_dir):
    table = os.path.join(scratch_dir, "dim")
    ids = lambda: {r.name: r.id for r in read_batches(spark, table, J.DIMENSION_SCHEMA).collect()}
    J.merge_new_names(spark, table, spark.createDataFrame([("x",), ("y",), (None,)], "name string"), 0)
    first = ids()
    for _ in range(2):
        J.merge_new_names(spark, table, spark.createDataFrame([("y",), ("z",), ("a",)], "name string"), 1)
        assert first.items() <= ids().items() and sorted(ids().values()) == [1, 2, 3, 4]


def test_complaint_counts_stream(spark, scratch_dir):
    landing, table = _landing(scratch_dir)
    cols = J.COMPLAINT_COLUMNS
    def row(p, c):
        return tuple(p if k == "product" else c if k == "submitted_via" else None for k in cols)
    spark.createDataFrame([row("P", "Web"), row("P", "Web"), row("N/A", "Web")], J.COMPLAINTS_SCHEMA) \
         .write.mode("append").parquet(landing)
    run_to_completion(J.complaint_counts_stream(spark, landing, table))
    spark.createDataFrame([row("P", "Web"), row("Q", "")], J.COMPLAINTS_SCHEMA).write.mode("append").parquet(landing)
    run_to_completion(J.complaint_counts_stream(spark, landing, table))
    got = {(r.product, r.channel): r.complaints_count for r in J.complaint_counts_table(spark, table).collect()}
    assert got == {("P", "Web"): 3}
