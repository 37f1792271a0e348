import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import models as M
from tidemark.operators.identifiers import train_test_split, with_row_index
from tidemark.plans import modeling as MD
from tidemark.plans import survey as SV


def test_split_is_partition_independent(spark, sf001):
    cohort = SV.clean_sleep_cohort(SV.survey(spark, sf001))
    a = train_test_split(cohort, ["survey_yr", "id"], 0.2, 42).select("survey_yr", "id", "conjunto")
    b = train_test_split(cohort.repartition(7), ["survey_yr", "id"], 0.2, 42).select("survey_yr", "id", "conjunto")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    test = a.filter("conjunto = 'test'").count()
    assert 0.15 < test / n < 0.25


def test_split_share_on_large_key_set(spark):
    keys = spark.range(200000).select(F.lit("2011_12").alias("survey_yr"), F.col("id"))
    share = train_test_split(keys, ["survey_yr", "id"], 0.2, 42).filter("conjunto = 'test'").count() / 200000
    assert abs(share - 0.2) < 0.01


def test_row_index_gap_free(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("g"), F.col("id").alias("v")).repartition(5)
    out = with_row_index(df, ["v"], "i", group="g")
    per = out.groupBy("g").agg(F.min("i"), F.max("i"), F.count(F.lit(1)), F.count_distinct("i")).collect()
    for r in per:
        assert r[1] == 1 and r[2] == r[3] == r[4]


def test_regression_metrics_brute_force(spark):
    rows = [(3.0, 2.5), (1.0, 1.0), (4.0, 5.0), (None, 2.0), (2.0, None), (6.0, 4.0)]
    df = spark.createDataFrame(rows, "y double, p double")
    got = M.regression_metrics(df, "y", "p").first()
    pairs = [(a, b) for a, b in rows if a is not None and b is not None]
    n = len(pairs)
    sse = sum((a - b) ** 2 for a, b in pairs)
    mean = sum(a for a, _ in pairs) / n
    sst = sum((a - mean) ** 2 for a, _ in pairs)
    assert got.n == n
    assert math.isclose(got.rmse, math.sqrt(sse / n))
    assert math.isclose(got.mae, sum(abs(a - b) for a, b in pairs) / n)
    assert math.isclose(got.r2, 1 - sse / sst)


def test_confusion_and_report_with_unpredicted_class(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "b"), ("c", "a")]
    df = spark.createDataFrame(rows, "y string, p string")
    cm = {(r.actual, r.predicho): r.n for r in M.confusion_matrix(df, "y", "p").collect()}
    assert len(cm) == 9 and cm[("c", "c")] == 0 and cm[("a", "b")] == 1
    rep = {r.clase: r for r in M.classification_report(df, "y", "p").collect()}
    assert rep["c"].precision == 0.0 and rep["c"].recall == 0.0 and rep["c"].f1 == 0.0
    assert math.isclose(rep["a"].precision, 0.5) and math.isclose(rep["b"].recall, 1.0)
    assert math.isclose(rep["accuracy"].f1, 2 / 5) and rep["accuracy"].support == 5
    assert math.isclose(rep["macro avg"].recall, (0.5 + 1.0 + 0.0) / 3)


def test_least_squares_matches_normal_equations(spark, sf001):
    import numpy as np
    view = SV.sleep_feature_view(SV.clean_sleep_cohort(SV.survey(spark, sf001)))
    rows = view.dropna(subset=MD.SLEEP_FEATURES + [MD.SLEEP_LABEL])
    model, _ = M.linear_regression(rows, rows, MD.SLEEP_FEATURES, MD.SLEEP_LABEL)
    data = np.array(rows.select(*MD.SLEEP_FEATURES, MD.SLEEP_LABEL).collect(), dtype=float)
    x = np.column_stack([data[:, :-1], np.ones(len(data))])
    beta = np.linalg.lstsq(x, data[:, -1], rcond=None)[0]
    lr = model.stages[-1]
    assert np.allclose(list(lr.coefficients) + [lr.intercept], beta, rtol=1e-6, atol=1e-8)


def test_regressors_share_a_split(spark, sf001):
    out = MD.behavior_regressor_comparison(SV.clean_behavior_cohort(SV.survey(spark, sf001))).collect()
    assert {r.modelo for r in out} == {"linear", "tree"}
    assert len({(r.n_train, r.n_test) for r in out}) == 1


def test_oversampling_balances_classes(spark, sf001):
    view = SV.diabetes_feature_view(SV.survey(spark, sf001))
    res = MD.oversample_classes(view).collect()
    assert len({r.n_final for r in res}) == 1
    assert max(r.n_original for r in res) == res[0].n_final


def test_classifier_support_is_test_rows(spark, sf001):
    view = SV.diabetes_feature_view(SV.survey(spark, sf001))
    rep = {r.clase: r for r in MD.diabetes_classifier(view).collect()}
    test = train_test_split(view, ["survey_yr", "id"], 0.3, 42).filter("conjunto = 'test'")
    assert rep["accuracy"].support == test.count()
    for r in test.groupBy("diabetes").count().collect():
        assert rep[r[0]].support == r[1]


def test_running_sum_split_matches_window(spark):
    from tidemark.operators.identifiers import running_sum
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("v"),
                                  F.lit(1).alias("c"))
    a = running_sum(df, "g", "v", "c", "s", partitions=7).select("g", "v", "s")
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = df.withColumn("s", F.sum("c").over(w)).select("g", "v", "s")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
