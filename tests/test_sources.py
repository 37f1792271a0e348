import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.sources.files import read_csv_columns, read_csv_inferred, read_csv_text, read_json_records
from tidemark.sources.sinks import write_csv, write_json, write_xml


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up rows with quotes, commas, padding, accents, newlines and null tokens.
    rows = [("1", ' "quoted", text ', "Año"), ("2", None, "N/A"), ("3", "line\nbreak", "")]
    df = spark.createDataFrame(rows, "id string, note string, tag string")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path)
    back = read_csv_text(spark, path, null_tokens=("N/A",))
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("1", ' "quoted", text ', "Año"), ("2", None, None), ("3", "line\nbreak", None)]


def test_csv_inferred_and_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "c.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a,b,c\n1, 2.5,x\nNA,3,y\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"a": "double", "b": "double", "c": "string"}
    assert read_csv_columns(spark, path, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError, match="zz"):
        read_csv_columns(spark, path, ["a", "zz"])
    assert read_csv_columns(spark, path, ["a", "zz"], strict=False).columns == ["a"]


def test_json_records_shapes(spark, scratch_dir):
    arr = os.path.join(scratch_dir, "arr.json")
    obj = os.path.join(scratch_dir, "obj.json")
    recs = [{"id": 1, "address": {"city": "X"}}, {"id": 2, "address": None}]
    with open(arr, "w") as f:
        json.dump(recs, f)
    with open(obj, "w") as f:
        json.dump({"users": recs}, f)
    a = read_json_records(spark, arr)
    o = read_json_records(spark, obj, key="users")
    assert a.count() == o.count() == 2
    assert sorted(r.id for r in o.collect()) == [1, 2]
    with pytest.raises(ValueError):
        read_json_records(spark, obj, key="missing")


def test_json_keeps_nulls_and_decimals(spark, scratch_dir):
    df = spark.createDataFrame([(1, None)], "id int, name string").withColumn(
        "amount", F.lit("12.500000").cast("decimal(18,6)"))
    path = os.path.join(scratch_dir, "j")
    write_json(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.startswith("part-"))
    rec = json.loads(text.strip())
    assert rec == {"id": 1, "name": None, "amount": "12.500000"}


def test_xml_round_trip_with_lists(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", ["x", "y"]), (2, None, [])], "id int, name string, tags array<string>")
    path = os.path.join(scratch_dir, "x")
    write_xml(df, path, root_tag="rows", row_tag="row")
    back = spark.read.option("rowTag", "row").xml(path)
    assert back.count() == 2
