import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidemark.operators.nested import flatten_nested
from tidemark.plans.collections import paid_cases_by_agency
from tidemark.plans.complaints import auto_clean
from tidemark.sources.files import read_json_records
from tidemark.sources.tables import Tables
from tidemark.streaming import jobs as J
from tidemark.streaming.batches import run_to_completion


def lose_last_commits(table):
    """Leave the stream as if it had died after its last batch was stored but before that was noted."""
    checkpoint, old = os.path.join(table, "_checkpoint"), table + "-old"
    os.rename(checkpoint, old)
    shutil.copytree(old, checkpoint)
    done = [f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.strip(".").split(".")[0].isdigit()]
    last = max(int(f.strip(".").split(".")[0]) for f in done)
    for f in done:
        if int(f.strip(".").split(".")[0]) == last:
            os.remove(os.path.join(checkpoint, "commits", f))


def made_up_complaints(spark, rows):
    made = [tuple({"product": p, "submitted_via": c}.get(k) for k in J.COMPLAINT_COLUMNS) for p, c in rows]
    return spark.createDataFrame(made, J.COMPLAINTS_SCHEMA)


def restarted(spark, scratch_dir, parts, start):
    """Run a stream over the first part, undo its last commit, and run it again with the second part added."""
    landing, table = (os.path.join(scratch_dir, x) for x in ("landing", "table"))
    parts[0].write.mode("append").parquet(landing)
    run_to_completion(start(landing, table))
    lose_last_commits(table)
    parts[1].write.mode("append").parquet(landing)
    run_to_completion(start(landing, table))
    return table


def test_status_stream_restarts_without_its_last_commit(spark, scratch_dir):
    log = spark.createDataFrame([(1, 1), (2, 1)], "proceso bigint, estado bigint").withColumn("fecha", F.to_date(F.lit("2020-01-05")))
    names = spark.createDataFrame([(1, "A", "X")], "id bigint, nombre_es string, clase_es string")
    table = restarted(spark, scratch_dir, (log, log.limit(1)), lambda s, t: J.current_status_stream(spark, s, t))
    assert sorted(r.n_entradas for r in J.current_status_table(spark, table, names).collect()) == [1, 2]


def test_paid_stream_restarts_without_its_last_commit(spark, scratch_dir, odd):
    t = Tables(spark, odd)
    first = F.col("proceso") % 2 == 0
    table = restarted(spark, scratch_dir, (t.bitacora.where(first), t.bitacora.where(~first)),
                      lambda s, to: J.paid_cases_stream(spark, s, to, t.procesos, t.empresas, t.estados))
    assert sorted(J.paid_cases_table(spark, table).collect(), key=str) == sorted(paid_cases_by_agency(t).collect(), key=str)


def test_counts_stream_restarts_without_its_last_commit(spark, scratch_dir):
    parts = made_up_complaints(spark, [("a", "x")] * 3), made_up_complaints(spark, [("a", "x"), ("b", "x")])
    table = restarted(spark, scratch_dir, parts, lambda s, t: J.complaint_counts_stream(spark, s, t))
    assert sorted(J.complaint_counts_table(spark, table).collect()) == [("a", "x", 4), ("b", "x", 1)]


def test_dimension_stream_restarts_without_its_last_commit(spark, scratch_dir):
    parts = made_up_complaints(spark, [("b", "x"), ("c", "x")]), made_up_complaints(spark, [("a", "y"), ("b", None)])
    table = restarted(spark, scratch_dir, parts, lambda s, t: J.dimension_merge_stream(spark, s, t))
    assert sorted(J.dimension_tables(spark, table).collect()) == [
        ("channel", 1, "x"), ("channel", 2, "y"), ("product", 1, "b"), ("product", 2, "c"), ("product", 3, "a")]


def test_cleaner_keeps_null_ids(spark):
    rows = [(None if i == 3 else str(1000 + i), str(i % 7)) for i in range(40)]
    out = auto_clean(spark.createDataFrame(rows, "complaint_id string, score string"))
    assert out.where("complaint_id is null").count() == 1 and out.count() == 40


def test_lists_in_lists_get_columns(spark):
    df = spark.sql("select array(named_struct('b', array(1, 2)), named_struct('b', array(3))) a")
    assert flatten_nested(df).first().asDict() == {"a_0_b_0": 1, "a_0_b_1": 2, "a_1_b_0": 3}


def test_a_json_object_without_records_is_refused(spark, scratch_dir):
    path = os.path.join(scratch_dir, "one.json")
    with open(path, "w") as f:
        f.write('\n {"a": 1}')
    with pytest.raises(ValueError, match="not a JSON array"):
        read_json_records(spark, path)
