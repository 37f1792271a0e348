import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidemark.operators import cleaning as C
from tidemark.plans import complaints as CP

CHECKED = ["read_complaints_text", "normalize_null_tokens", "coerce_numeric", "parse_booleans",
           "drop_exact_duplicates", "normalize_categories", "complaint_key_check", "promote_numeric",
           "drop_sparse_columns"]


@pytest.mark.parametrize("name", CHECKED)
def test_complaints_job_matches_sql(spark, sf001, name):
    df = getattr(CP, "run_" + name)(spark, sf001)
    assert_same(df, sf001, getattr(CP, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["read_complaints_text", "normalize_categories", "complaint_key_check",
                                  "drop_exact_duplicates"])
def test_complaints_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(CP, "run_" + name)(spark, odd)
    assert_same(df, odd, getattr(CP, name.upper() + "_SQL"))


def test_missing_source_is_clear_error(spark, scratch_dir):
    from tidemark.sources.files import SourceMissing, read_csv_text
    with pytest.raises(SourceMissing):
        read_csv_text(spark, os.path.join(scratch_dir, "absent.csv"))


def test_name_rules():
    assert C.standardize_name("Timely response?") == "timely_response?"
    assert C.standardize_name("Sub-product") == "sub_product"
    assert C.standardize_name(" Rate (%) #\nof cases ") == "rate_pct_num_of_cases"
    assert C.standardize_name("CamelCase") == "camelcase"
    assert C.sql_safe_name("Timely response?") == "timely_response"
    assert C.sql_safe_name("ZIP code") == "zip_code"
    assert C.sql_safe_name("Complaint ID") == "complaint_id"
    assert C.sql_safe_name("Año de pago") == "año_de_pago"
    assert C.sql_safe_name("???") == "col"


def test_name_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`A-b` int, `a b` int")
    with pytest.raises(ValueError):
        C.standardize_names(df)


def test_normalize_categories_idempotent(spark, sf001):
    once = CP.run_normalize_categories(spark, sf001)
    twice = C.normalize_categories(once)
    assert once.exceptAll(twice).count() == 0


def test_categories_unicode_space(spark):
    # Made-up cells with tabs, newlines and a no-break space around the values.
    df = spark.createDataFrame([("\tM\n",), (" Femenino ",), (None,), ("",)], "g string")
    got = [r[0] for r in C.normalize_categories(df).collect()]
    assert got == ["male", "female", None, ""]


def test_infer_types_thresholds(spark):
    # Made-up columns: 10 rows each, exercising each threshold.
    rows = [("yes", "2020-01-0%d" % (i % 9 + 1), "1,5" if i < 8 else "x", "a", None) for i in range(10)]
    df = spark.createDataFrame(rows, "b string, d string, n string, s string, e string")
    got = {r.columna: (r.tipo, r.cuota) for r in C.infer_types(df).collect()}
    assert got["b"] == ("boolean", None)
    assert got["d"][0] == "date"
    assert got["n"] == ("double", 0.8)
    assert got["s"] == ("string", None)
    assert got["e"] == ("boolean", None)


def test_parse_dates_picks_one_format(spark):
    rows = [("03/04/2020",), ("13/04/2020",), ("01/12/2019",), ("25/12/2021",), ("bad",)]
    df = spark.createDataFrame(rows, "d string")
    out, plan = C.parse_dates(df, ["d"])
    assert plan[0]["formato"] == "d/M/yyyy"
    got = [r[0] for r in out.collect()]
    assert str(got[0]) == "2020-04-03" and got[4] is None


def test_star_schema_laws(spark, sf001, scratch_dir):
    text = CP.read_complaints_text(spark, sf001)
    agg = CP.load_star_schema(text, scratch_dir)
    dp = spark.read.parquet(os.path.join(scratch_dir, "dim_product"))
    dc = spark.read.parquet(os.path.join(scratch_dir, "dim_channel"))
    fact = spark.read.parquet(os.path.join(scratch_dir, "fact_complaint"))
    checked = spark.read.parquet(os.path.join(scratch_dir, "complaint_key_check"))
    conflicting = checked.filter("conflicto AND complaint_id IS NOT NULL").select("complaint_id")
    assert fact.join(conflicting, "complaint_id", "left_semi").count() == 0
    for d in (dp, dc):
        n = d.count()
        assert d.select("name").distinct().count() == n
        assert sorted(r[0] for r in d.select("id").collect()) == list(range(1, n + 1))
    # complaint ids are unique in the fact and never NULL
    assert fact.filter(F.col("complaint_id").isNull()).count() == 0
    assert fact.select("complaint_id").distinct().count() == fact.count()
    # joining back to the dimensions returns the staged names
    staged = CP.staging(text)
    loaded, _ = CP.loadable_rows(staged)
    back = (fact.join(dp.withColumnRenamed("id", "product_id").withColumnRenamed("name", "product"),
                      "product_id", "left")
                .select("complaint_id", "product"))
    expect = loaded.select(F.col("__id").alias("complaint_id"), F.col("__product").alias("product"))
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0
    # the aggregate equals a count of the loaded facts with both names
    direct = (expect.join(loaded.select(F.col("__id").alias("complaint_id"), F.col("__channel").alias("channel")),
                          "complaint_id")
                    .filter("product IS NOT NULL AND channel IS NOT NULL")
                    .groupBy("product", "channel").count())
    assert direct.exceptAll(agg.select("product", "channel", F.col("complaints_count").alias("count"))).count() == 0
    assert agg.count() == direct.count()


def test_star_schema_requires_columns(spark):
    df = spark.createDataFrame([("x",)], "issue string")
    with pytest.raises(ValueError, match="product"):
        CP.staging(df)


def test_auto_clean_runs(spark, odd):
    out = CP.run_auto_clean_complaints(spark, odd)
    assert out.count() > 0
    assert all(c == C.standardize_name(c) for c in out.columns)
