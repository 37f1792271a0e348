import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidemark.plans import survey as SV
from tidemark.operators import cleaning as C
from tidemark.operators import stats as S

CHECKED = [
    "table_shape", "missingness", "data_dictionary", "column_cardinality", "constant_columns",
    "describe_numeric", "describe_categorical", "top_values", "central_tendency", "tukey_outlier_counts",
    "correlation_columns", "pearson_matrix", "top_correlations", "spearman_matrix", "impute_median",
    "cap_iqr", "winsorize_columns", "survey_range_rules", "histogram_by_group", "box_stats",
    "scatter_density", "kde_curve",
]


@pytest.mark.parametrize("name", CHECKED)
def test_survey_job_matches_sql(spark, sf001, name):
    df = getattr(SV, "run_" + name)(spark, sf001)
    assert_same(df, sf001, getattr(SV, name.upper() + "_SQL"), rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("name", ["describe_numeric", "top_values", "pearson_matrix", "spearman_matrix",
                                  "cap_iqr", "histogram_by_group", "box_stats"])
def test_survey_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(SV, "run_" + name)(spark, odd)
    assert_same(df, odd, getattr(SV, name.upper() + "_SQL"), rel=1e-7, abs_=1e-9)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "x int")
    row = {r.columna: r for r in SV.P.describe_numeric(df, ["x"]).collect()}["x"]
    assert (row.q1, row.mediana, row.q3) == (1.75, 3.0, 5.5)


def test_constant_column_gives_null_r(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.var_x, r.var_y): r.r for r in S.pearson_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] == 1.0 and rows[("b", "b")] is None


def test_p_value_matches_known_answer():
    assert math.isclose(S.t_test_p_value(-0.15345983832353002, 4485), 4.8617e-25, rel_tol=1e-4)
    assert S.t_test_p_value(1.0, 10) == 0.0
    assert S.t_test_p_value(0.3, 2) is None


def test_spearman_ties_brute_force(spark):
    # Small hand-made pairs with ties and NULLs, checked against a direct ranking.
    rows = [(1.0, 2.0), (1.0, 3.0), (2.0, 3.0), (3.0, None), (None, 1.0), (5.0, 1.0), (5.0, 8.0), (7.0, 8.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = S.spearman_pairs(df, [(0, "x", "y")]).first()
    pairs = [(a, b) for a, b in rows if a is not None and b is not None]

    def ranks(v):
        srt = sorted(v)
        return [srt.index(t) + 1 + (srt.count(t) - 1) / 2 for t in v]
    rx, ry = ranks([a for a, _ in pairs]), ranks([b for _, b in pairs])
    n = len(pairs)
    mx, my = sum(rx) / n, sum(ry) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    sxx = sum((a - mx) ** 2 for a in rx)
    syy = sum((b - my) ** 2 for b in ry)
    assert got.n == n
    assert math.isclose(got.rho, sxy / math.sqrt(sxx * syy), rel_tol=1e-12)


def test_winsorize_keeps_rows_and_nulls(spark, sf001):
    raw = SV.survey(spark, sf001)
    out = SV.winsorize_columns(raw)
    assert out.count() == raw.count()
    for c in SV.WINSORIZED:
        assert out.filter(F.col(c).isNull()).count() == raw.filter(F.col(c).isNull()).count()


def test_range_rules_idempotent(spark, sf001):
    once = SV.range_rules(SV.survey(spark, sf001))
    twice = SV.range_rules(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dedupe_by_key_one_row_per_key(spark, odd):
    raw = SV.survey(spark, odd)
    out = SV.dedupe_survey(raw)
    assert out.count() == raw.select("survey_yr", "id").distinct().count()
    assert out.columns == raw.columns
    assert out.groupBy("survey_yr", "id").count().filter("count > 1").count() == 0


def test_approx_quantiles_within_rank_error(spark, sf001):
    raw = SV.survey(spark, sf001)
    got = S.approx_quantiles(raw, ["bmi"]).collect()
    vals = sorted(r.bmi for r in raw.select("bmi").collect() if r.bmi is not None)
    n = len(vals)
    for r in got:
        assert r.n == n
        lo = sum(1 for v in vals if v < r.valor)
        hi = sum(1 for v in vals if v <= r.valor)
        target = r.p * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_write_cohorts(spark, sf0001, scratch_dir):
    raw = SV.survey(spark, sf0001)
    out = SV.write_cohorts(raw, scratch_dir)
    back = spark.read.parquet(out["sleep_cohort"])
    assert back.count() == SV.clean_sleep_cohort(raw).count()
    assert dict(back.dtypes)["sleep_hrs_night"] == "double"
    audit = spark.read.parquet(out["sleep_audit"]).orderBy("etapa").collect()
    assert [r.etapa for r in audit] == [1, 2, 3, 4, 5]
    assert audit[-1].filas == back.count()


def test_behavior_cohort_requires_columns(spark):
    df = spark.createDataFrame([(1, "2011_12")], "id bigint, survey_yr string")
    with pytest.raises(ValueError, match="sex_age"):
        SV.clean_behavior_cohort(df)


def _interp(vals, p):
    vals = sorted(vals)
    pos = p * (len(vals) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(vals) - 1)
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


def test_box_stats_by_age_band_brute_force(spark, sf001):
    cohort = SV.clean_behavior_cohort(SV.survey(spark, sf001))
    got = {(r.medida, r.banda): r for r in SV.behavior_box_stats_by_age_band(cohort).collect()}
    rows = cohort.select("age", *SV.BEHAVIOR_MEASURES).collect()

    def band(age):
        for a, b in zip(SV.AGE_BAND_EDGES, SV.AGE_BAND_EDGES[1:]):
            if age is not None and a <= age < b:
                return f"[{a}, {b})"
        return None
    groups = {}
    for r in rows:
        for m in SV.BEHAVIOR_MEASURES:
            if r[m] is not None:
                groups.setdefault((m, band(r.age)), []).append(float(r[m]))
    assert set(got) == set(groups)
    for key, vals in groups.items():
        g = got[key]
        q1, q3 = _interp(vals, 0.25), _interp(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [v for v in vals if lo <= v <= hi]
        assert g.n == len(vals)
        assert math.isclose(g.q1, q1) and math.isclose(g.mediana, _interp(vals, 0.5)) and math.isclose(g.q3, q3)
        assert g.bigote_inf == min(inside) and g.bigote_sup == max(inside)
        assert g.atipicos == len(vals) - len(inside)


def test_behavior_correlation_matrix_symmetric(spark, sf001):
    m = {(r.var_x, r.var_y): r.r for r in SV.run_behavior_correlation_matrix(spark, sf001).collect()}
    assert len(m) == 16
    for (a, b), r in m.items():
        assert r is None or (abs(r) <= 1 and m[(b, a)] == r)


def test_cohort_comparison_counts(spark, sf001):
    raw = SV.survey(spark, sf001)
    got = {r.survey_yr: r for r in SV.survey_cohort_comparison(raw).collect()}
    sleep = {r[0]: r[1] for r in SV.clean_sleep_cohort(raw).groupBy("survey_yr").count().collect()}
    behavior = {r[0]: r[1] for r in SV.clean_behavior_cohort(raw).groupBy("survey_yr").count().collect()}
    raw_counts = {r[0]: r[1] for r in raw.groupBy("survey_yr").count().collect()}
    assert set(got) == set(raw_counts)
    for yr, r in got.items():
        assert r.filas_encuesta == raw_counts[yr]
        assert r.filas_sueno == sleep.get(yr, 0) and r.filas_conducta == behavior.get(yr, 0)
        assert r.personas <= r.filas_encuesta


def test_approx_sleep_cohort_keeps_exact_rows(spark, sf001):
    raw = SV.survey(spark, sf001)
    exact = SV.clean_sleep_cohort(raw)
    approx = SV.approx_sleep_cohort(raw)
    keys_e = exact.select("survey_yr", "id")
    keys_a = approx.select("survey_yr", "id")
    assert keys_e.exceptAll(keys_a).count() == 0 and keys_a.exceptAll(keys_e).count() == 0
    j = exact.alias("e").join(approx.alias("a"), ["survey_yr", "id"])
    assert j.filter(F.col("e.days_ment_hlth_bad") != F.col("a.days_ment_hlth_bad")).count() == 0
    assert j.filter(F.abs(F.col("e.days_ment_hlth_bad_z") - F.col("a.days_ment_hlth_bad_z")) > 1e-9).count() == 0
    lo, hi = exact.agg(F.min("sleep_hrs_night"), F.max("sleep_hrs_night")).first()
    inner = j.filter((F.col("e.sleep_hrs_night") > lo) & (F.col("e.sleep_hrs_night") < hi))
    assert inner.filter(F.col("e.sleep_hrs_night") != F.col("a.sleep_hrs_night")).count() == 0


def test_sleep_feature_view_rules(spark, sf001):
    view = SV.sleep_feature_view(SV.clean_sleep_cohort(SV.survey(spark, sf001)))
    for r in view.collect():
        s = r.sleep_hrs_night
        assert r.sleep_deficit == max(7 - s, 0) and r.sleep_excess == max(s - 9, 0)
        band = "muy_bajo" if s <= 5 else "adecuado_bajo" if s <= 7 else "adecuado_alto" if s <= 9 else "alto"
        assert r.sleep_cat == band and r.sleep_cat_num == SV.SLEEP_BANDS.index(band) + 1
        if r.gender is not None:
            assert r.gender_num == {"female": 1, "male": 2}.get(r.gender, r.gender_num)
        assert (r.sleep_deficit_x_age is None) == (r.age is None)


def test_diabetes_view_scaling_and_bands(spark, sf001):
    raw = SV.survey(spark, sf001)
    view = SV.diabetes_feature_view(raw)
    complete = raw.dropna(subset=SV.DIABETES_COMPLETE)
    assert view.count() == complete.count()
    for c in ["age", "bmi", "hh_income_mid", "sleep_hrs_night", "phys_active_days"]:
        m, sd = view.agg(F.avg(c), F.stddev_samp(c)).first()
        assert abs(m) < 1e-9 and abs(sd - 1) < 1e-9
    assert view.filter(F.col("gender_female") == F.col("gender_male")).count() == 0
    one_band = (F.col("alcohol_year_cat_bajo").cast("int") + F.col("alcohol_year_cat_medio").cast("int")
                + F.col("alcohol_year_cat_alto").cast("int"))
    assert view.filter(one_band != 1).count() == 0
    lo, hi = complete.agg(F.min("alcohol_year"), F.max("alcohol_year")).first()
    w = (hi - lo) / 3
    for r in view.select("alcohol_year", "alcohol_year_cat").collect():
        expect = "bajo" if r.alcohol_year <= lo + w else "medio" if r.alcohol_year <= lo + 2 * w else "alto"
        assert r.alcohol_year_cat == expect


def test_exact_quantiles_equal_sparks_percentile(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 101 / 7).alias("x"), F.lit(None).cast("double").alias("none"),
                                  F.when(F.col("id") % 3 == 0, F.lit(5)).alias("same"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.77, 1.0]
    got = SV.P.exact_quantiles(df, ["x", "none", "same"], probs)
    want = df.select(F.percentile("x", probs)).first()[0]
    assert got["x"] == pytest.approx(want, rel=1e-12)
    assert got["none"] == [None] * 6 and got["same"] == [5.0] * 6
    assert SV.P.exact_quantiles(df.where("false"), ["x"], [0.5]) == {"x": [None]}


@pytest.mark.parametrize("n", [10**9, 10**11])
def test_p_values_of_very_many_rows_follow_the_normal_law(n):
    for t in (0.5, 2.0, 5.0):
        r = t / math.sqrt(n - 2 + t * t)
        assert math.isclose(S.t_test_p_value(r, n), math.erfc(t / math.sqrt(2)), rel_tol=1e-6)


def test_p_value_series_meets_the_beta_function():
    for r in (0.001, 0.02, 0.1):
        assert math.isclose(S.t_test_p_value(r, 20_000), S.regularized_beta(1 - r * r, 9_999.0, 0.5), rel_tol=1e-8)
