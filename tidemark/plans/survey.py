"""Health-survey jobs: profiles, distributions, cleaning rules and cohorts.

The survey holds one interview row per person and survey cycle; about a
third of the rows repeat a ``(survey_yr, id)`` key.  Profiles run over all
rows as given; the cohorts de-duplicate by key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning as C
from tidemark.operators import features as FE
from tidemark.operators import profiling as P
from tidemark.operators import stats as S
from tidemark.operators.profiling import q
from tidemark.session import stored
from tidemark.sources.tables import over_all_cores, read_table

KEY = ["survey_yr", "id"]

# Short descriptions of the survey columns, used by the data dictionary.
SURVEY_DESCRIPTIONS = {
    "id": "Number of the person within a survey cycle",
    "survey_yr": "Two-year cycle of the interview",
    "gender": "Sex recorded at screening",
    "age": "Years of age at screening, 80 for anyone older",
    "age_decade": "Ten-year group of the age",
    "education": "Highest level of schooling of adults",
    "marital_status": "Whether married, widowed, divorced, separated, never married or living together",
    "hh_income_mid": "Middle of the household's yearly income bracket, in dollars",
    "poverty": "Family income divided by the poverty guideline",
    "weight": "Measured body weight (kg)",
    "height": "Measured standing height (cm)",
    "bmi": "Weight divided by squared height (kg/m2)",
    "pulse": "Heartbeats in sixty seconds",
    "bp_sys_ave": "Mean of the upper blood pressure readings (mm Hg)",
    "bp_dia_ave": "Mean of the lower blood pressure readings (mm Hg)",
    "tot_chol": "Cholesterol of all kinds in the blood (mmol/L)",
    "diabetes": "Whether a doctor ever told the person of having diabetes",
    "health_gen": "How the person rates their own health",
    "days_ment_hlth_bad": "Of the past 30 days, those with stress, low mood or emotional trouble",
    "days_phys_hlth_bad": "Of the past 30 days, those with illness or injury",
    "sleep_hrs_night": "Hours slept on a usual weekday night",
    "sleep_trouble": "Whether the person told a doctor of bad sleep",
    "phys_active": "Whether the person does moderate or hard sport",
    "phys_active_days": "Days in a usual week with moderate or hard activity",
    "alcohol_day": "Drinks on a day on which the person drinks",
    "alcohol_year": "Days of the past year on which the person drank",
    "smoke_now": "Whether someone who has smoked still does",
    "sex_ever": "Whether the person ever had sex",
    "sex_age": "Years of age at the first time",
    "sex_num_partn_life": "Number of partners so far",
    "sex_num_part_year": "Number of partners in the past twelve months",
    "same_sex": "Whether any partner was of the same sex",
}
NO_DESCRIPTION = "Not described"

# Plausibility rules of the survey answers (bounds inclusive unless open).
RANGE_RULES = {
    "sex_age": {"low": 8, "high": 60},
    "sex_num_partn_life": {"low": 0},
    "sex_num_part_year": {"low": 0},
    "sleep_hrs_night": {"low": 0, "high": 24, "low_open": True},
    "days_ment_hlth_bad": {"low": 0, "high": 30},
}
WINSORIZED = ["sex_num_partn_life", "sex_num_part_year", "alcohol_year", "sleep_hrs_night"]

# Sleep bands (right-closed) and their codes.
SLEEP_EDGES = [float("-inf"), 5.0, 7.0, 9.0, float("inf")]
SLEEP_BANDS = ["muy_bajo", "adecuado_bajo", "adecuado_alto", "alto"]
ALCOHOL_BANDS = ["bajo", "medio", "alto"]

DIABETES_COMPLETE = ["diabetes", "gender", "age", "bmi", "phys_active_days", "hh_income_mid",
                     "sleep_hrs_night", "alcohol_year", "smoke_now"]
DIABETES_SCALED = ["age", "bmi", "hh_income_mid", "sleep_hrs_night", "phys_active_days", "bmi_age_ratio"]


def survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey")


# ------------------------------------------------------------------ profiles

def range_rules(df: DataFrame) -> DataFrame:
    """Implausible answers become NULL, rows stay; then first-sex age above age becomes NULL."""
    cols = ["id", "survey_yr", "age", "sex_age", "sex_num_partn_life", "sex_num_part_year",
            "sleep_hrs_night", "days_ment_hlth_bad"]
    out = C.null_outside_range(df.select(*cols), RANGE_RULES)
    return C.null_if_exceeds(out, "sex_age", "age")


def winsorize_columns(df: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    return C.winsorize(df.select("id", "survey_yr", *WINSORIZED), WINSORIZED, lower, upper)


def dedupe_survey(df: DataFrame) -> DataFrame:
    return C.dedupe_by_key(df, KEY)


def profile(df: DataFrame, k_top: int = 5, k_corr: int = 15) -> DataFrame:
    """Full profile as long ``(seccion, columna, metrica, valor)`` rows.

    Null tokens are normalised in text columns (after stripping), text
    columns that are entirely numeric are promoted, then shape, missingness,
    dictionary, cardinality, numeric and text summaries, top values and the
    strongest correlations are stacked into one frame.
    """
    df = C.normalize_nulls(df, C.READER_NULL_TOKENS, strip=True)
    _, df = C.promote_numeric_text_columns(df)
    # Every section below re-reads the typed table: write it once to the
    # shared checkpoint folder instead of re-running the typing per section.
    df = stored(df)
    counts = P.count_all_values(df)

    def long(frame: DataFrame, section: str, key: str | None) -> DataFrame:
        metrics = [c for c in frame.columns if c != key]
        items = [F.struct(F.lit(m).alias("metrica"), F.col(f"`{m}`").cast("string").alias("valor"))
                 for m in metrics]
        keycol = F.col(key).cast("string") if key else F.lit(None).cast("string")
        return frame.select(F.lit(section).alias("seccion"), keycol.alias("columna"),
                            F.inline(F.array(*items)))

    tv = P.top_values(df, k=k_top, counts=counts).select(
        "columna", F.concat(F.lit("top"), F.col("puesto").cast("string")).alias("puesto"),
        F.concat(F.coalesce("valor", F.lit("NULL")), F.lit(" ("), F.col("n").cast("string"), F.lit(")"))
        .alias("valor"))
    tops = tv.select(F.lit("valores_frecuentes").alias("seccion"), "columna",
                     F.col("puesto").alias("metrica"), "valor")
    corr = S.top_correlations(df, k_corr).select(
        F.lit("correlaciones").alias("seccion"),
        F.concat("var1", F.lit(" ~ "), "var2").alias("columna"),
        F.concat(F.lit("top"), F.col("puesto").cast("string")).alias("metrica"),
        F.col("r").cast("string").alias("valor"))
    parts = [
        long(P.table_shape(df), "forma", None),
        long(P.missingness(df), "faltantes", "columna"),
        long(P.data_dictionary(df, SURVEY_DESCRIPTIONS, NO_DESCRIPTION), "diccionario", "columna"),
        long(P.cardinality(df, counts=counts), "cardinalidad", "columna"),
        long(P.describe_numeric(df, counts=counts), "numericas", "columna"),
        long(P.describe_categorical(df, counts=counts), "categoricas", "columna"),
        tops, corr,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- cohorts

BEHAVIOR_COLUMNS = ["survey_yr", "id", "gender", "age", "sex_ever", "sex_age",
                    "sex_num_partn_life", "sex_num_part_year"]
PARTNER_COUNTS = ["sex_num_partn_life", "sex_num_part_year"]


def behavior_cohort_rows(df: DataFrame) -> DataFrame:
    """Typed, de-duplicated, filtered, range-checked and complete behaviour rows."""
    df = C.select_rename(df, {c: c for c in BEHAVIOR_COLUMNS})
    df = df.withColumn("sex_ever", C.parse_boolean(q("sex_ever"), C.COHORT_TRUE_TOKENS,
                                                   C.COHORT_FALSE_TOKENS, strip=True))
    df = C.dedupe_by_key(df, KEY)
    df = df.filter(F.col("sex_ever") == F.lit(True))
    df = C.null_outside_range(df, {c: RANGE_RULES[c] for c in ["sex_age", *PARTNER_COUNTS]})
    df = C.null_if_exceeds(df, "sex_age", "age")
    return C.require_complete(df, all_of=["sex_age"], any_of=PARTNER_COUNTS)


def clean_behavior_cohort(df: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """The sexual-behaviour cohort, winsorised counts with log1p copies and a sex_age z-score.

    Quantile bounds and the sex_age moments are taken over the kept rows.
    """
    kept = stored(behavior_cohort_rows(df))
    bounds = P.exact_quantiles(kept, PARTNER_COUNTS, [lower, upper])
    stats = kept.agg(F.avg(F.col("sex_age").cast("double")).alias("m"),
                     F.stddev_pop(F.col("sex_age").cast("double")).alias("s")).first()
    out = kept
    for c in PARTNER_COUNTS:
        low, high = bounds[c]
        out = out.withColumn(c, C.clip(q(c), low, high) if low is not None else q(c).cast("double"))
    out = FE.log1p_features(out, PARTNER_COUNTS)
    m, s = stats["m"], stats["s"]
    age = F.col("sex_age").cast("double")
    z = age if (m is None or not s) else (age - F.lit(m)) / F.lit(s)
    return out.select("survey_yr", "id", "gender", "age", "sex_ever", "sex_age", *PARTNER_COUNTS,
                      *[f"{c}_log1p" for c in PARTNER_COUNTS], z.alias("sex_age_z"))


SLEEP_COLUMNS = ["survey_yr", "id", "gender", "age", "sleep_hrs_night", "days_ment_hlth_bad"]
SLEEP = "sleep_hrs_night"
DAYS = "days_ment_hlth_bad"


def _sleep_stages(df: DataFrame):
    read = C.select_rename(df, {c: c for c in SLEEP_COLUMNS})
    dedup = C.dedupe_by_key(read, KEY)
    ranged = C.null_outside_range(dedup, {SLEEP: RANGE_RULES[SLEEP], DAYS: RANGE_RULES[DAYS]})
    return read, dedup, ranged


def _scaled(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``_z`` (population deviation) and ``_minmax`` copies from one aggregation."""
    row = df.agg(*[F.avg(q(c)).alias(f"m_{c}") for c in cols], *[F.stddev_pop(q(c)).alias(f"s_{c}") for c in cols],
                 *[F.min(q(c)).alias(f"lo_{c}") for c in cols], *[F.max(q(c)).alias(f"hi_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s, lo, hi = row[f"m_{c}"], row[f"s_{c}"], row[f"lo_{c}"], row[f"hi_{c}"]
        x = q(c)
        out = out.withColumn(f"{c}_z", x if (m is None or not s) else (x - F.lit(m)) / F.lit(s))
        out = out.withColumn(f"{c}_minmax", x if (lo is None or hi == lo) else (x - F.lit(lo)) / F.lit(hi - lo))
    return out


def _sleep_winsorised(ranged: DataFrame, approximate: bool, lower: float, upper: float) -> DataFrame:
    typed = ranged.withColumn(SLEEP, q(SLEEP).cast("double")).withColumn(DAYS, q(DAYS).cast("double"))
    return C.winsorize(typed, [SLEEP], lower, upper, approximate=approximate)


def sleep_cohort_rows(df: DataFrame, lower: float = 0.01, upper: float = 0.99, approximate: bool = False) -> DataFrame:
    """One row per person with range-checked answers and winsorised sleep; answers may be missing."""
    return _sleep_winsorised(stored(_sleep_stages(df)[2]), approximate, lower, upper)


def clean_sleep_cohort(df: DataFrame, lower: float = 0.01, upper: float = 0.99,
                       approximate: bool = False) -> DataFrame:
    """The sleep and mental-health cohort with winsorised sleep and scaled copies."""
    complete = C.require_complete(sleep_cohort_rows(df, lower, upper, approximate), all_of=[SLEEP, DAYS])
    out = _scaled(complete, [SLEEP, DAYS])
    return out.select("survey_yr", "id", "gender", "age", SLEEP, DAYS, f"{SLEEP}_z", f"{SLEEP}_minmax",
                      f"{DAYS}_z", f"{DAYS}_minmax")


def approx_sleep_cohort(df: DataFrame) -> DataFrame:
    """The sleep cohort with sketch-based (approximate) winsorising bounds."""
    return clean_sleep_cohort(df, approximate=True).select("survey_yr", "id", SLEEP, DAYS, f"{DAYS}_z")


def sleep_cleaning_audit(df: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Rows and NULL counts after each stage of the sleep cohort cleaning."""
    read, dedup, ranged = _sleep_stages(df)
    wins = _sleep_winsorised(ranged, False, lower, upper)
    complete = C.require_complete(wins, all_of=[SLEEP, DAYS])
    stages = [(1, "read", read), (2, "deduplicated", dedup), (3, "range_checked", ranged),
              (4, "winsorised", wins), (5, "complete", complete)]
    return P.cleaning_audit(stages, {"nulos_sueno": SLEEP, "nulos_dias": DAYS})


def sleep_feature_view(cohort: DataFrame) -> DataFrame:
    """Model-ready sleep view from the sleep cohort."""
    x = q(SLEEP)
    out = cohort.select(
        "survey_yr", "id", "gender", "age", SLEEP, f"{SLEEP}_z", DAYS,
        FE.hinge(x, low=7.0).alias("sleep_deficit"), FE.hinge(x, high=9.0).alias("sleep_excess"))
    out = out.withColumn("sleep_deficit_x_age", F.col("sleep_deficit") * F.col("age").cast("double"))
    out = out.withColumn("sleep_cat", FE.bin_by_edges(x, SLEEP_EDGES, SLEEP_BANDS, right=True))
    out = FE.ordinal_encode(out, "sleep_cat", "sleep_cat_num", order=SLEEP_BANDS)
    out = FE.ordinal_encode(out, "gender", "gender_num")
    return out.select("survey_yr", "id", "gender", "gender_num", "age", SLEEP, f"{SLEEP}_z",
                      "sleep_deficit", "sleep_excess", "sleep_deficit_x_age", "sleep_cat", "sleep_cat_num", DAYS)


def diabetes_feature_view(df: DataFrame) -> DataFrame:
    """Complete cases, BMI-to-age ratio, sample z-scores, alcohol bands and indicators."""
    base = C.require_complete(df.select("id", "survey_yr", *DIABETES_COMPLETE), all_of=DIABETES_COMPLETE)
    base = FE.combine_features(base, ratios={"bmi_age_ratio": ("bmi", "age")})
    base = FE.bin_equal_width(base, "alcohol_year", 3, ALCOHOL_BANDS, "alcohol_year_cat")
    scaled, _ = FE.standardize_with_stats(base, DIABETES_SCALED)
    scaled = FE.one_hot(scaled, "gender", ["female", "male"])
    scaled = FE.one_hot(scaled, "alcohol_year_cat", ALCOHOL_BANDS)
    scaled = FE.one_hot(scaled, "smoke_now", ["No", "Yes"])
    return scaled.select(
        "id", "survey_yr", "diabetes", "gender", *[q(c).cast("double").alias(c) for c in
                                                   ["age", "bmi", "phys_active_days", "hh_income_mid",
                                                    "sleep_hrs_night"]],
        "alcohol_year", "smoke_now", "bmi_age_ratio", "alcohol_year_cat", "gender_female", "gender_male",
        "alcohol_year_cat_bajo", "alcohol_year_cat_medio", "alcohol_year_cat_alto", "smoke_now_no",
        "smoke_now_yes")


def sleep_mental_correlation_tests(cohort: DataFrame) -> DataFrame:
    return S.correlation_tests(cohort, [(SLEEP, DAYS)])


def behavior_correlation_tests(cohort: DataFrame) -> DataFrame:
    return S.correlation_tests(cohort, [("sex_age", "sex_num_partn_life"), ("sex_age", "sex_num_part_year")])


# Age bands of the behaviour analysis: left-closed [10, 20) ... [60, 80); age 80 falls outside.
AGE_BAND_EDGES = [10, 20, 30, 40, 50, 60, 80]
BEHAVIOR_MEASURES = ["sex_age", "sex_num_partn_life", "sex_num_part_year"]


def behavior_box_stats_by_age_band(cohort: DataFrame) -> DataFrame:
    """Box-plot numbers of each behaviour measure per age band, from one unpivot.

    Bands are left-closed; ages outside every band (under 10, 80) form the
    NULL band.
    """
    labels = [f"[{a}, {b})" for a, b in zip(AGE_BAND_EDGES, AGE_BAND_EDGES[1:])]
    banded = cohort.withColumn("banda", FE.bin_by_edges(F.col("age").cast("double"),
                                                        [float(e) for e in AGE_BAND_EDGES], labels, right=False))
    return S.box_stats(long_with_band(banded), "valor", ["medida", "banda"])


def long_with_band(banded: DataFrame) -> DataFrame:
    """``(banda, medida, valor)`` rows of the behaviour measures."""
    args = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in BEHAVIOR_MEASURES)
    return banded.select("banda", *BEHAVIOR_MEASURES).selectExpr(
        "banda", f"stack({len(BEHAVIOR_MEASURES)}, {args}) AS (medida, valor)")


def behavior_correlation_matrix(cohort: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson matrix of age and the behaviour measures in the cohort."""
    return S.pearson_matrix(cohort, ["sex_age", "sex_num_partn_life", "sex_num_part_year", "age"])


def survey_cohort_comparison(df: DataFrame) -> DataFrame:
    """Both cleaned cohorts side by side per survey cycle, to audit the two cleanings together.

    Per ``survey_yr``: raw rows and distinct people, rows kept by the sleep
    and by the behaviour cohort, and the mean of each cohort's measures.
    Cycles with no kept rows show 0 rows and NULL means.
    """
    raw = df.groupBy("survey_yr").agg(F.count(F.lit(1)).alias("filas_encuesta"),
                                      F.count_distinct("id").alias("personas"))
    sleep = clean_sleep_cohort(df).groupBy("survey_yr").agg(
        F.count(F.lit(1)).alias("filas_sueno"), F.avg(SLEEP).alias("media_sueno"),
        F.avg(DAYS).alias("media_dias_mala_salud_mental"))
    behavior = clean_behavior_cohort(df).groupBy("survey_yr").agg(
        F.count(F.lit(1)).alias("filas_conducta"), F.avg(F.col("sex_age").cast("double")).alias("media_edad_inicio"),
        F.avg("sex_num_partn_life").alias("media_parejas_vida"))
    out = raw.join(sleep, "survey_yr", "left").join(behavior, "survey_yr", "left")
    return out.select("survey_yr", "filas_encuesta", "personas",
                      F.coalesce("filas_sueno", F.lit(0)).cast("bigint").alias("filas_sueno"),
                      F.coalesce("filas_conducta", F.lit(0)).cast("bigint").alias("filas_conducta"),
                      "media_sueno", "media_dias_mala_salud_mental", "media_edad_inicio", "media_parejas_vida")


# --------------------------------------------- entry points over a folder

def run_table_shape(spark, folder):
    return P.table_shape(survey(spark, folder))


def run_missingness(spark, folder):
    return P.missingness(survey(spark, folder))


def run_data_dictionary(spark, folder):
    return P.data_dictionary(survey(spark, folder), SURVEY_DESCRIPTIONS, NO_DESCRIPTION)


def run_column_cardinality(spark, folder):
    return P.cardinality(over_all_cores(survey(spark, folder)))


def run_constant_columns(spark, folder):
    return P.constant_columns(over_all_cores(survey(spark, folder)))


def run_describe_numeric(spark, folder):
    return P.describe_numeric(over_all_cores(survey(spark, folder)))


def run_describe_categorical(spark, folder):
    return P.describe_categorical(over_all_cores(survey(spark, folder)))


def run_top_values(spark, folder):
    return P.top_values(over_all_cores(survey(spark, folder)), k=5)


def run_central_tendency(spark, folder):
    return P.central_tendency(over_all_cores(survey(spark, folder)))


def run_tukey_outlier_counts(spark, folder):
    return P.tukey_outlier_counts(over_all_cores(survey(spark, folder)))


def run_correlation_columns(spark, folder):
    return S.correlation_columns(survey(spark, folder))


def run_pearson_matrix(spark, folder):
    return S.pearson_matrix(survey(spark, folder))


def run_top_correlations(spark, folder):
    return S.top_correlations(survey(spark, folder), 15)


def run_spearman_matrix(spark, folder):
    return S.spearman_matrix(over_all_cores(survey(spark, folder)))


def run_approx_quantiles(spark, folder):
    return S.approx_quantiles(survey(spark, folder))


def run_impute_median(spark, folder):
    return C.impute_median(over_all_cores(survey(spark, folder)))


def run_cap_iqr(spark, folder):
    return C.cap_iqr(over_all_cores(survey(spark, folder)))


def run_winsorize_columns(spark, folder):
    return winsorize_columns(over_all_cores(survey(spark, folder)))


def run_survey_range_rules(spark, folder):
    return range_rules(survey(spark, folder))


def run_dedupe_survey_by_key(spark, folder):
    return dedupe_survey(survey(spark, folder))


def run_histogram_by_group(spark, folder):
    return S.histogram(survey(spark, folder), "bmi", 30, "gender")


def run_kde_curve(spark, folder):
    return S.kde_curve(survey(spark, folder), "bmi", 200)


def run_box_stats(spark, folder):
    return S.box_stats(survey(spark, folder), "bmi", "gender")


def run_scatter_density(spark, folder):
    return S.scatter_density(survey(spark, folder), "age", "bmi", "gender", 20)


def run_profile_survey(spark, folder):
    return profile(over_all_cores(survey(spark, folder)))


def run_behavior_box_stats_by_age_band(spark, folder):
    return behavior_box_stats_by_age_band(clean_behavior_cohort(survey(spark, folder)))


def run_behavior_correlation_matrix(spark, folder):
    return behavior_correlation_matrix(clean_behavior_cohort(survey(spark, folder)))


def run_survey_cohort_comparison(spark, folder):
    return survey_cohort_comparison(survey(spark, folder))


def run_clean_behavior_cohort(spark, folder):
    return clean_behavior_cohort(survey(spark, folder))


def run_clean_sleep_cohort(spark, folder):
    return clean_sleep_cohort(survey(spark, folder))


def run_approx_sleep_cohort(spark, folder):
    return approx_sleep_cohort(survey(spark, folder))


def run_sleep_cleaning_audit(spark, folder):
    return sleep_cleaning_audit(survey(spark, folder))


def run_sleep_feature_view(spark, folder):
    return sleep_feature_view(clean_sleep_cohort(survey(spark, folder)))


def run_diabetes_feature_view(spark, folder):
    return diabetes_feature_view(survey(spark, folder))


def run_sleep_mental_correlation_tests(spark, folder):
    return sleep_mental_correlation_tests(clean_sleep_cohort(survey(spark, folder)))


def run_behavior_correlation_tests(spark, folder):
    return behavior_correlation_tests(clean_behavior_cohort(survey(spark, folder)))


# --- Expected-result SQL (DuckDB) used by the tests to check the jobs above. ---

# Columns of the survey table and their Spark types.
SURVEY_SCHEMA = [
    ("id", "bigint"), ("survey_yr", "string"), ("gender", "string"), ("age", "int"), ("age_decade", "string"),
    ("education", "string"), ("marital_status", "string"), ("hh_income_mid", "int"), ("poverty", "double"),
    ("weight", "double"), ("height", "double"), ("bmi", "double"), ("pulse", "int"), ("bp_sys_ave", "int"),
    ("bp_dia_ave", "int"), ("tot_chol", "double"), ("diabetes", "string"), ("health_gen", "string"),
    ("days_ment_hlth_bad", "int"), ("days_phys_hlth_bad", "int"), ("sleep_hrs_night", "int"),
    ("sleep_trouble", "string"), ("phys_active", "string"), ("phys_active_days", "int"), ("alcohol_day", "int"),
    ("alcohol_year", "int"), ("smoke_now", "string"), ("sex_ever", "string"), ("sex_age", "int"),
    ("sex_num_partn_life", "int"), ("sex_num_part_year", "int"), ("same_sex", "string"),
]
_ALL = [c for c, _ in SURVEY_SCHEMA]
_NUM = [c for c, t in SURVEY_SCHEMA if t in ("int", "bigint", "double")]
_NUM_NO_ID = [c for c in _NUM if c != "id"]
_TXT = [c for c, t in SURVEY_SCHEMA if t == "string"]


def _union(parts):
    return "\nUNION ALL\n".join(parts)


TABLE_SHAPE_SQL = f"""
SELECT COUNT(*) AS filas, CAST({len(_ALL)} AS INTEGER) AS columnas, CAST({len(_NUM)} AS INTEGER) AS numericas,
       CAST({len(_ALL) - len(_NUM)} AS INTEGER) AS otras,
       CAST({' + '.join(f'COUNT(*) FILTER (WHERE {c} IS NULL)' for c in _ALL)} AS BIGINT) AS celdas_nulas
FROM survey
"""

MISSINGNESS_SQL = _union([
    f"SELECT '{c}' AS columna, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulos, COUNT(*) AS total, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / COUNT(*) AS tasa FROM survey" for c in _ALL])

DATA_DICTIONARY_SQL = _union([
    f"SELECT '{c}' AS columna, '{t}' AS tipo, "
    f"round_even(100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*), 2)::DOUBLE AS pct_nulos, "
    f"'{SURVEY_DESCRIPTIONS.get(c, NO_DESCRIPTION).replace(chr(39), chr(39) * 2)}' AS descripcion FROM survey" for c, t in SURVEY_SCHEMA])

COLUMN_CARDINALITY_SQL = _union([f"SELECT '{c}' AS columna, COUNT(DISTINCT {c}) AS distintos FROM survey"
                                 for c in _ALL])

CONSTANT_COLUMNS_SQL = _union([
    f"""SELECT '{c}' AS columna, COUNT(DISTINCT {c}) AS distintos, bool_or({c} IS NULL) AS tiene_nulos,
       COUNT(DISTINCT {c}) <= 1 AS constante_sin_nulo,
       COUNT(DISTINCT {c}) + CASE WHEN bool_or({c} IS NULL) THEN 1 ELSE 0 END <= 1 AS constante_con_nulo
FROM survey""" for c in _ALL])

DESCRIBE_NUMERIC_SQL = _union([
    f"""SELECT '{c}' AS columna, COUNT({c}) AS n, AVG({c})::DOUBLE AS media, STDDEV_SAMP({c})::DOUBLE AS desv,
       MIN({c})::DOUBLE AS minimo, quantile_cont({c}, 0.25)::DOUBLE AS q1,
       quantile_cont({c}, 0.5)::DOUBLE AS mediana, quantile_cont({c}, 0.75)::DOUBLE AS q3,
       MAX({c})::DOUBLE AS maximo, 100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS pct_nulos,
       (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25))::DOUBLE AS iqr,
       (MAX({c}) - MIN({c}))::DOUBLE AS rango
FROM survey""" for c in _NUM_NO_ID])

DESCRIBE_CATEGORICAL_SQL = _union([
    f"""SELECT '{c}' AS columna, COUNT({c}) AS n, COUNT(DISTINCT {c}) AS distintos,
       (SELECT {c} FROM survey WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS moda,
       COALESCE((SELECT COUNT(*) FROM survey WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC LIMIT 1), 0)
         AS frecuencia
FROM survey""" for c in _TXT])

TOP_VALUES_SQL = _union([
    f"""SELECT * FROM (
  SELECT '{c}' AS columna,
         CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c} ASC NULLS FIRST) AS INTEGER) AS puesto,
         {c} AS valor, COUNT(*) AS n, (SELECT COUNT(DISTINCT {c}) FROM survey) AS cardinalidad
  FROM survey GROUP BY {c}) WHERE puesto <= 5""" for c in _TXT])

CENTRAL_TENDENCY_SQL = _union([
    f"""SELECT '{c}' AS columna, AVG({c})::DOUBLE AS media, quantile_cont({c}, 0.5)::DOUBLE AS mediana,
       MIN({c})::DOUBLE AS minimo, MAX({c})::DOUBLE AS maximo,
       (SELECT {c}::DOUBLE FROM survey WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1)
         AS moda
FROM survey""" for c in _NUM_NO_ID])

TUKEY_OUTLIER_COUNTS_SQL = _union([
    f"""SELECT '{c}' AS columna, q.q1::DOUBLE AS q1, q.q3::DOUBLE AS q3,
       (SELECT COUNT(*) FROM survey WHERE {c} < q.q1 - 1.5 * (q.q3 - q.q1) OR {c} > q.q3 + 1.5 * (q.q3 - q.q1))
         AS atipicos
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM survey) q""" for c in _NUM_NO_ID])

CORRELATION_COLUMNS_SQL = "SELECT * FROM (" + _union([
    f"SELECT '{c}' AS columna, COUNT(DISTINCT {c}) AS distintos FROM survey" for c in _NUM
    if c.lower() not in ("id", "identifier")]) + ") WHERE distintos > 2"

_CORR_CANDIDATES = [c for c in _NUM if c.lower() not in ("id", "identifier")]
_KEEP = "(SELECT list(columna) FROM (" + CORRELATION_COLUMNS_SQL + "))"


def _pearson_select(a: str, b: str, out_a: str, out_b: str) -> str:
    r = (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
         f"THEN {'1.0' if a == b else f'regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))'} END")
    return (f"SELECT '{a}' AS {out_a}, '{b}' AS {out_b}, regr_count({b}, {a}) AS n, ({r})::DOUBLE AS r "
            f"FROM survey")


PEARSON_MATRIX_SQL = ("SELECT * FROM (" + _union([_pearson_select(a, b, "var_x", "var_y")
                                                   for a in _CORR_CANDIDATES for b in _CORR_CANDIDATES])
                      + f") WHERE list_contains({_KEEP}, var_x) AND list_contains({_KEEP}, var_y)")

TOP_CORRELATIONS_SQL = ("SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs(r) DESC, var1, var2) AS INTEGER) AS puesto, "
                        "var1, var2, r FROM (" + _union([_pearson_select(a, b, "var1", "var2")
                                                         for a in _CORR_CANDIDATES for b in _CORR_CANDIDATES
                                                         if a < b])
                        + f") WHERE r IS NOT NULL AND list_contains({_KEEP}, var1) AND list_contains({_KEEP}, var2)"
                        " ORDER BY puesto LIMIT 15")


def _spearman_select(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS var1, '{b}' AS var2, COUNT(*) AS n,
       (CASE WHEN COUNT(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(ry, rx) END)::DOUBLE AS rho
FROM (SELECT rank() OVER (ORDER BY {a}) + (COUNT(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY {b}) + (COUNT(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS ry
      FROM survey WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""


SPEARMAN_MATRIX_SQL = ("SELECT * FROM (" + _union([_spearman_select(a, b) for a in _CORR_CANDIDATES
                                                    for b in _CORR_CANDIDATES if a < b])
                       + f") WHERE list_contains({_KEEP}, var1) AND list_contains({_KEEP}, var2)")

IMPUTE_MEDIAN_SQL = "SELECT " + ", ".join(
    f"COALESCE(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM survey)::DOUBLE) AS {c}"
    if c in _NUM_NO_ID else c for c in _ALL) + " FROM survey"


def _clip_sql(c: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE LEAST(GREATEST(CAST({c} AS DOUBLE), {lo}), {hi}) END"


CAP_IQR_SQL = ("WITH q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in _NUM_NO_ID)
    + " FROM survey) SELECT " + ", ".join(
    f"CASE WHEN q.{c}_q3 - q.{c}_q1 IS NULL OR q.{c}_q3 - q.{c}_q1 = 0 THEN CAST(s.{c} AS DOUBLE) ELSE "
    + _clip_sql(f"s.{c}", f"q.{c}_q1 - 1.5 * (q.{c}_q3 - q.{c}_q1)", f"q.{c}_q3 + 1.5 * (q.{c}_q3 - q.{c}_q1)")
    + f" END AS {c}" if c in _NUM_NO_ID else f"s.{c}" for c in _ALL) + " FROM survey s, q")

WINSORIZE_COLUMNS_SQL = (
    "WITH q AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.01) AS {c}_lo, quantile_cont({c}, 0.99) AS {c}_hi" for c in WINSORIZED)
    + " FROM survey) SELECT s.id, s.survey_yr, " + ", ".join(
        _clip_sql(f"s.{c}", f"q.{c}_lo", f"q.{c}_hi") + f" AS {c}" for c in WINSORIZED)
    + " FROM survey s, q")

SURVEY_RANGE_RULES_SQL = """
SELECT id, survey_yr, age,
       CASE WHEN sex_age BETWEEN 8 AND 60 AND NOT (age IS NOT NULL AND sex_age > age) THEN sex_age END AS sex_age,
       CASE WHEN sex_num_partn_life >= 0 THEN sex_num_partn_life END AS sex_num_partn_life,
       CASE WHEN sex_num_part_year >= 0 THEN sex_num_part_year END AS sex_num_part_year,
       CASE WHEN sleep_hrs_night > 0 AND sleep_hrs_night <= 24 THEN sleep_hrs_night END AS sleep_hrs_night,
       CASE WHEN days_ment_hlth_bad BETWEEN 0 AND 30 THEN days_ment_hlth_bad END AS days_ment_hlth_bad
FROM survey
"""

HISTOGRAM_BY_GROUP_SQL = """
WITH b AS (SELECT MIN(bmi) AS lo, MAX(bmi) AS hi FROM survey WHERE bmi IS NOT NULL),
v AS (SELECT gender, CAST(CASE WHEN b.hi = b.lo THEN 1
                               ELSE LEAST(FLOOR((bmi - b.lo) / (b.hi - b.lo) * 30.0) + 1, 30) END AS INTEGER) AS bin
      FROM survey, b WHERE bmi IS NOT NULL),
g AS (SELECT DISTINCT gender FROM v),
grid AS (SELECT g.gender, CAST(r.range AS INTEGER) AS bin FROM g, range(1, 31) r)
SELECT grid.gender, grid.bin, b.lo + (grid.bin - 1) * ((b.hi - b.lo) / 30) AS lower,
       CASE WHEN grid.bin = 30 THEN b.hi ELSE b.lo + grid.bin * ((b.hi - b.lo) / 30) END AS upper,
       (SELECT COUNT(*) FROM v WHERE v.gender IS NOT DISTINCT FROM grid.gender AND v.bin = grid.bin) AS n
FROM grid, b
"""

BOX_STATS_SQL = """
WITH q AS (SELECT gender, COUNT(*) AS n, quantile_cont(bmi, 0.25) AS q1, quantile_cont(bmi, 0.5) AS mediana,
                  quantile_cont(bmi, 0.75) AS q3
           FROM survey WHERE bmi IS NOT NULL GROUP BY gender)
SELECT q.gender, q.n, q.q1, q.mediana, q.q3,
       MIN(s.bmi) FILTER (WHERE s.bmi >= q.q1 - 1.5 * (q.q3 - q.q1) AND s.bmi <= q.q3 + 1.5 * (q.q3 - q.q1))
         AS bigote_inf,
       MAX(s.bmi) FILTER (WHERE s.bmi >= q.q1 - 1.5 * (q.q3 - q.q1) AND s.bmi <= q.q3 + 1.5 * (q.q3 - q.q1))
         AS bigote_sup,
       COUNT(*) FILTER (WHERE s.bmi < q.q1 - 1.5 * (q.q3 - q.q1) OR s.bmi > q.q3 + 1.5 * (q.q3 - q.q1)) AS atipicos
FROM q JOIN survey s ON s.gender IS NOT DISTINCT FROM q.gender AND s.bmi IS NOT NULL
GROUP BY q.gender, q.n, q.q1, q.mediana, q.q3
"""

SCATTER_DENSITY_SQL = """
WITH v AS (SELECT gender, CAST(age AS DOUBLE) AS x, bmi AS y FROM survey WHERE age IS NOT NULL AND bmi IS NOT NULL),
b AS (SELECT MIN(x) AS x0, MAX(x) AS x1, MIN(y) AS y0, MAX(y) AS y1 FROM v)
SELECT gender,
       CAST(CASE WHEN x1 = x0 THEN 1 ELSE LEAST(FLOOR((x - x0) / (x1 - x0) * 20.0) + 1, 20) END AS INTEGER) AS bx,
       CAST(CASE WHEN y1 = y0 THEN 1 ELSE LEAST(FLOOR((y - y0) / (y1 - y0) * 20.0) + 1, 20) END AS INTEGER) AS "by",
       COUNT(*) AS n
FROM v, b GROUP BY 1, 2, 3
"""

KDE_CURVE_SQL = """
WITH v AS (SELECT bmi AS x FROM survey WHERE bmi IS NOT NULL),
s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(x) * POW(COUNT(*), -0.2) AS h, MIN(x) AS lo, MAX(x) AS hi FROM v),
grid AS (SELECT CAST(r.range AS INTEGER) AS punto,
                CASE WHEN r.range = 200 THEN s.hi ELSE s.lo + (r.range - 1) * ((s.hi - s.lo) / 199) END AS gx
         FROM s, range(1, 201) r)
SELECT grid.punto, grid.gx AS x,
       SUM(EXP(-POW((grid.gx - v.x) / s.h, 2) / 2)) / (s.n * s.h * SQRT(2 * PI())) AS densidad
FROM grid, v, s GROUP BY grid.punto, grid.gx, s.n, s.h
"""


def write_cohorts(df: DataFrame, dest: str) -> dict[str, str]:
    """Write both cleaned cohorts as typed Parquet tables and the sleep audit beside them."""
    import os
    from tidemark.sources.sinks import write_parquet
    out = {name: os.path.join(dest, name) for name in ("behavior_cohort", "sleep_cohort", "sleep_audit")}
    write_parquet(clean_behavior_cohort(df), out["behavior_cohort"])
    write_parquet(clean_sleep_cohort(df), out["sleep_cohort"])
    write_parquet(sleep_cleaning_audit(df), out["sleep_audit"])
    return out
