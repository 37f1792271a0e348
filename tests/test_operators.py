import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions.formatting import day_month_year, plain_number
from tidemark.operators import profiling as P
from tidemark.operators import relational as R
from tidemark.operators import stats as S
from tidemark.operators.features import bin_by_edges, bin_equal_width, hinge, one_hot, ordinal_encode
from tidemark.operators.identifiers import sample_rows
from tidemark.operators.stats import auto_bins, histogram


def test_role_playing_join(spark):
    fact = spark.createDataFrame([(1, 10, 20), (2, 10, 99)], "id int, a int, b int")
    dim = spark.createDataFrame([(10, "x"), (20, "y")], "k int, name string")
    out = R.role_playing_join(fact, dim, "k", {"a": {"name": "name_a"}, "b": {"name": "name_b"}}).collect()
    assert [(r.id, r.name_a, r.name_b) for r in out] == [(1, "x", "y")]


def test_lookup_keys_null_name(spark):
    df = spark.createDataFrame([("p",), (None,), ("q",)], "product string")
    dim = spark.createDataFrame([(1, "p"), (2, "q")], "id bigint, name string")
    got = sorted((r.product, r.product_id) for r in R.lookup_keys(df, dim, "product").collect()
                 if r.product is not None)
    assert got == [("p", 1), ("q", 2)]
    assert R.lookup_keys(df, dim, "product").filter("product IS NULL").first().product_id is None


def test_group_max_with_ties_and_null_group(spark):
    df = spark.createDataFrame([("a", "t1", 3), ("a", "t2", 3), ("a", "t3", 1), (None, "t4", 9)],
                               "g string, t string, n int")
    got = sorted((r.g, r.t) for r in R.group_max_with_ties(df, ["g"], "n").collect())
    assert got == [("a", "t1"), ("a", "t2")]


def test_sort_rows_null_placement(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, "a")], "i int, s string")
    assert [r.i for r in R.sort_rows(df, [("s", "asc")]).collect()] == [3, 2, 1]
    assert [r.i for r in R.sort_rows(df, [("s", "desc")]).collect()] == [1, 2, 3]


def test_ordered_aggregates(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (1, None, 3), (2, None, 1)], "k int, v string, o int")
    arr = {r.k: r["values"] for r in R.ordered_array_agg(df, ["k"], F.col("v"), [F.col("o")]).collect()}
    assert arr == {1: ["a", "b", None], 2: [None]}
    txt = {r.k: r.text for r in R.ordered_string_agg(df, ["k"], F.col("v"), [F.col("o")], "; ", "(none)").collect()}
    assert txt == {1: "a; b", 2: "(none)"}


def test_ranked_top_k(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(20)], "i int, v int")
    out = R.ranked_top_k(df, [F.desc("v"), F.asc("i")], 5).orderBy("rank").collect()
    assert [r.rank for r in out] == [1, 2, 3, 4, 5] and [r.i for r in out] == [3, 7, 11, 15, 19]


def test_formatting(spark):
    df = spark.createDataFrame([(42.0,), (0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(plain_number(F.col("x"), 6)).collect()] == ["42.", "0.5", None]
    d = spark.sql("SELECT DATE'2024-03-07' AS d").select(day_month_year(F.col("d"))).first()[0]
    assert d == "07-03-2024"


def test_bins(spark):
    df = spark.createDataFrame([(0.0,), (3.0,), (6.0,), (9.0,), (None,)], "x double")
    got = [r.c for r in bin_equal_width(df, "x", 3, ["a", "b", "c"], "c").collect()]
    assert got == ["a", "a", "b", "c", None]
    e = [r[0] for r in df.select(bin_by_edges(F.col("x"), [float("-inf"), 3.0, 6.0, float("inf")],
                                              ["lo", "mid", "hi"])).collect()]
    assert e == ["lo", "lo", "mid", "hi", None]
    h = [r[0] for r in df.select(hinge(F.col("x"), low=7.0)).collect()]
    assert h == [7.0, 4.0, 1.0, 0.0, None]


def test_codes_and_indicators(spark):
    df = spark.createDataFrame([("male",), ("female",), (None,)], "g string")
    codes = {r.g: r.c for r in ordinal_encode(df, "g", "c").collect()}
    assert codes == {"female": 1, "male": 2, None: None}
    oh = one_hot(df, "g", ["female", "male"]).collect()
    assert [(r.g_female, r.g_male) for r in oh] == [(False, True), (True, False), (False, False)]


def test_sample_rows_repeatable(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") * 7).alias("v"))
    a = sorted(r.id for r in sample_rows(df, 25, ["id"], 3).collect())
    b = sorted(r.id for r in sample_rows(df.repartition(9), 25, ["id"], 3).collect())
    assert a == b and len(a) == 25


def test_histogram_auto_bins(spark):
    df = spark.createDataFrame([(float(i),) for i in range(100)], "x double")
    h = histogram(df, "x", "auto")
    assert h.agg(F.sum("n")).first()[0] == 100
    assert h.count() == auto_bins(100, 0.0, 99.0, 49.5)


def test_filter_rows_null_never_passes(spark):
    df = spark.createDataFrame([(1, "a", True), (2, None, None), (3, "b", False)], "i int, s string, f boolean")
    assert [r.i for r in R.filter_rows(df, equals={"s": "a"}).collect()] == [1]
    assert [r.i for r in R.filter_rows(df, isin={"s": ["a", "b"]}, is_true=["f"]).collect()] == [1]
    assert [r.i for r in R.filter_rows(df, not_null=["s"]).collect()] == [1, 3]


def test_format_fields_null_as_default(spark):
    from tidemark.functions.formatting import format_fields
    df = spark.createDataFrame([("x", None)], "a string, b string")
    got = df.select(format_fields("%s, [%s]", [F.col("a"), F.col("b")], [None, "?"])).first()[0]
    assert got == "x, [?]"


def test_star_schema_without_source_keys(spark, scratch_dir):
    from tidemark.plans import complaints as CP
    df = spark.createDataFrame([("P", "Web"), ("P", "Web"), ("Q", "Fax")], "product string, submitted_via string")
    agg = CP.load_star_schema(df, scratch_dir)
    assert sorted((r.product, r.channel, r.complaints_count) for r in agg.collect()) == [
        ("P", "Web", 1), ("Q", "Fax", 1)]


@pytest.mark.parametrize("parts", [1, 3, 100])
def test_large_groups_are_sorted_in_parts(spark, parts):
    rows = [("a", i) for i in range(100)] + [("b", 7), ("b", 3), ("c", None)]
    df = spark.createDataFrame(rows[::-1], "k string, v int")
    part = F.coalesce(F.floor(F.col("v") * parts / 100), F.lit(10 ** 6))
    got = {r.k: (r["values"], r.total) for r in R.ordered_array_agg(
        df, ["k"], F.col("v"), [F.col("v")], where=F.col("v").isNotNull(), part=part, measures={"total": (F.sum, F.col("v"))}).collect()}
    assert got == {"a": (list(range(100)), 4950), "b": ([3, 7], 10), "c": ([], None)}


def test_density_of_a_continuous_column(spark):
    values = np.random.default_rng(3).gamma(2.0, 3.0, 3000)
    got = S.kde_curve(spark.createDataFrame(pd.DataFrame({"v": values})), "v").orderBy("punto").toPandas()
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    exact = np.exp(-((grid[:, None] - values) / h) ** 2 / 2).sum(1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert np.allclose(got.x, grid) and np.abs(got.densidad - exact).max() < 1e-9


def test_split_and_protected_columns(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "b", 2.0)], "i int, s string, d double")
    assert [part.columns for part in P.split_by_type(df)] == [["i", "d"], ["s"]]
    assert {r.columna for r in P.constant_columns(df, protect=["i"]).where("constante_con_nulo").collect()} == {"d"}


def test_rank_correlation_with_missing_and_many_values(spark, monkeypatch):
    draw = np.random.default_rng(5)
    data = pd.DataFrame({c: np.where(draw.random(400) < 0.3, np.nan, draw.integers(0, 9, 400)) for c in "abc"})
    data["c"] = data.c + data.a.fillna(0)
    data["d"] = 1.0
    df = spark.createDataFrame(data.astype(object).where(data.notna(), None), "a double, b double, c double, d double")
    expected = data.corr("spearman")
    for limit in (S.RANK_TABLE_BYTES, 0):
        monkeypatch.setattr(S, "RANK_TABLE_BYTES", limit)
        got = S.spearman_matrix(df, list("abcd")).collect()
        assert len(got) == 6
        for r in got:
            assert r.n == (data[r.var1].notna() & data[r.var2].notna()).sum()
            assert r.rho is None if "d" in (r.var1, r.var2) else abs(r.rho - expected.loc[r.var1, r.var2]) < 1e-12
