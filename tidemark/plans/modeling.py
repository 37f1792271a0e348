"""Model jobs on the survey cohorts: splits, regressors, classifier, balancing.

Splits hash the ``(survey_yr, id)`` key with a seed, so a row's set never
depends on partitioning; all rows sharing a key fall on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import models as M
from tidemark.operators.cleaning import require_complete
from tidemark.operators.features import indicator
from tidemark.operators.identifiers import train_test_split
from tidemark.plans import survey as SV
from tidemark.session import stored

KEY = ["survey_yr", "id"]

SLEEP_FEATURES = ["sleep_hrs_night", "age", "gender_num"]
SLEEP_LABEL = "days_ment_hlth_bad"
BEHAVIOR_FEATURES = ["sex_age", "age", "gender_male"]
BEHAVIOR_LABEL = "sex_num_part_year"
DIABETES_LABEL = "diabetes"
DIABETES_EXCLUDED = {"id", "survey_yr", "diabetes", "gender", "phys_active_days", "alcohol_year_cat", "smoke_now"}


def split_cohort(cohort: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return train_test_split(cohort, KEY, test_size, seed).select(*KEY, "conjunto")


def _score(pred: DataFrame, label: str, name: str, n_train: int, n_test: int) -> DataFrame:
    m = M.regression_metrics(pred, label, "prediction")
    return m.select(F.lit(name).alias("modelo"), F.lit(n_train).cast("bigint").alias("n_train"),
                    F.lit(n_test).cast("bigint").alias("n_test"), "rmse", "mae", "r2")


def sleep_linear_regression(view: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Least squares of poor mental-health days on sleep, age and gender code; test-set scores."""
    rows = require_complete(view, all_of=SLEEP_FEATURES + [SLEEP_LABEL])
    split = stored(train_test_split(rows, KEY, test_size, seed))
    train, test = split.filter("conjunto = 'train'"), split.filter("conjunto = 'test'")
    n_train, n_test = train.count(), test.count()
    _, pred = M.linear_regression(train, test, SLEEP_FEATURES, SLEEP_LABEL)
    return _score(pred, SLEEP_LABEL, "linear", n_train, n_test)


def behavior_rows(cohort: DataFrame) -> DataFrame:
    rows = require_complete(cohort, all_of=[BEHAVIOR_LABEL, "sex_age", "gender", "age"])
    return rows.withColumn("gender_male", indicator(F.col("gender"), "male"))


def behavior_regressor_comparison(cohort: DataFrame, test_size: float = 0.25, seed: int = 42,
                                  max_depth: int = 4) -> DataFrame:
    """Least squares against a depth-limited regression tree on the same split."""
    rows = behavior_rows(cohort)
    split = stored(train_test_split(rows, KEY, test_size, seed))
    train, test = split.filter("conjunto = 'train'"), split.filter("conjunto = 'test'")
    n_train, n_test = train.count(), test.count()
    _, lin = M.linear_regression(train, test, BEHAVIOR_FEATURES, BEHAVIOR_LABEL)
    _, tree = M.tree_regression(train, test, BEHAVIOR_FEATURES, BEHAVIOR_LABEL, max_depth, seed)
    return _score(lin, BEHAVIOR_LABEL, "linear", n_train, n_test).unionByName(
        _score(tree, BEHAVIOR_LABEL, "tree", n_train, n_test))


def diabetes_features(view: DataFrame) -> list[str]:
    return [c for c in view.columns if c not in DIABETES_EXCLUDED]


def diabetes_model_input(view: DataFrame) -> DataFrame:
    """Indicators as 0/1; a missing ratio (age 0) is set to 0, the mean of its z-scored column."""
    feats = diabetes_features(view)
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats]
    return view.select(*KEY, DIABETES_LABEL, *cols)


def diabetes_classifier(view: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """L2 logistic regression for diabetes; the classification report on held-out rows."""
    data = diabetes_model_input(view)
    split = stored(train_test_split(data, KEY, test_size, seed))
    train, test = split.filter("conjunto = 'train'"), split.filter("conjunto = 'test'")
    _, pred = M.logistic_regression(train, test, diabetes_features(view), DIABETES_LABEL)
    return M.classification_report(pred, DIABETES_LABEL, "predicted_label")


def oversample_classes(view: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Class sizes of the training rows before and after oversampling to the largest class."""
    train = stored(train_test_split(view, KEY, test_size, seed).filter("conjunto = 'train'").drop("conjunto"))
    balanced = M.oversample(train, DIABETES_LABEL, train.columns, seed)
    before = train.groupBy(F.col(DIABETES_LABEL).alias("clase")).agg(F.count(F.lit(1)).alias("n_original"))
    after = balanced.groupBy(F.col(DIABETES_LABEL).alias("clase")).agg(F.count(F.lit(1)).alias("n_final"))
    return before.join(after, before.clase.eqNullSafe(after.clase)).select(before.clase, "n_original", "n_final")


# --------------------------------------------- entry points over a folder

def run_train_test_split(spark, folder):
    return split_cohort(SV.clean_sleep_cohort(SV.survey(spark, folder)), 0.2, 42)


def run_sleep_linear_regression(spark, folder):
    cohort = SV.clean_sleep_cohort(SV.survey(spark, folder))
    return sleep_linear_regression(SV.sleep_feature_view(cohort))


def run_behavior_regressor_comparison(spark, folder):
    return behavior_regressor_comparison(SV.clean_behavior_cohort(SV.survey(spark, folder)))


def run_diabetes_classifier(spark, folder):
    return diabetes_classifier(SV.diabetes_feature_view(SV.survey(spark, folder)))


def run_oversample_classes(spark, folder):
    return oversample_classes(SV.diabetes_feature_view(SV.survey(spark, folder)))
