"""Baseline models with Spark ML, and their scores as aggregations.

Fitting uses ``pyspark.ml``: least squares through the distributed normal
equations, a binned regression tree, and L-BFGS logistic regression.  Only
coefficients and per-class counts ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.identifiers import split_fraction, with_row_index
from tidemark.operators.profiling import q
from tidemark.session import checkpoint_root


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, RMSE, MAE and R² (1 - SSE/SST around the mean of the label) over complete pairs."""
    pairs = df.select(q(label).cast("double").alias("y"), q(pred).cast("double").alias("p")) \
              .filter(F.col("y").isNotNull() & F.col("p").isNotNull())
    err = F.col("y") - F.col("p")
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                    F.sum(F.abs(err)).alias("sae"), F.var_pop("y").alias("vy"))
    sst = F.col("vy") * F.col("n")
    return agg.select("n", F.sqrt(F.try_divide(F.col("sse"), F.col("n").cast("double"))).alias("rmse"),
                      F.try_divide(F.col("sae"), F.col("n").cast("double")).alias("mae"),
                      F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def confusion_matrix(df: DataFrame, actual: str, pred: str) -> DataFrame:
    """Counts of (actual, predicted) over the union of both class sets, zero cells included."""
    pairs = df.select(q(actual).cast("string").alias("a"), q(pred).cast("string").alias("p"))
    counts = pairs.groupBy("a", "p").agg(F.count(F.lit(1)).alias("cnt"))
    classes = pairs.select(F.col("a").alias("c")).unionByName(pairs.select(F.col("p").alias("c"))).distinct()
    # The class set is a label set (a handful of values): it is gathered once
    # to lay out the grid as a generated array on each class row.
    labels = sorted((r[0] for r in classes.collect()), key=lambda v: (v is None, v))
    grid = classes.select(F.col("c").alias("actual"),
                          F.explode(F.array(*[F.lit(v).cast("string") for v in labels])).alias("predicho"))
    cond = F.col("actual").eqNullSafe(F.col("a")) & F.col("predicho").eqNullSafe(F.col("p"))
    return (grid.join(counts, cond, "left")
                .select("actual", "predicho", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("n")))


def classification_report(df: DataFrame, actual: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class; accuracy; macro and weighted averages."""
    cm = confusion_matrix(df, actual, pred)
    per = cm.groupBy("actual").agg(
        F.sum(F.when(F.col("actual").eqNullSafe(F.col("predicho")), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support"))
    pp = cm.groupBy(F.col("predicho").alias("pc")).agg(F.sum("n").alias("pred_n"))
    per = per.join(pp, F.col("actual").eqNullSafe(F.col("pc"))).select(
        F.col("actual").alias("clase"), "tp", "support", "pred_n")
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred_n").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    per = per.select("clase", prec.alias("precision"), rec.alias("recall"), "support", "tp")
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1)
    tot = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double"))
    summary = tot.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("clase"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("clase"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("clase"),
                 F.try_divide(F.col("wp"), F.col("total").cast("double")).alias("precision"),
                 F.try_divide(F.col("wr"), F.col("total").cast("double")).alias("recall"),
                 F.try_divide(F.col("wf"), F.col("total").cast("double")).alias("f1"),
                 F.col("total").alias("support")))))
    return per.select("clase", "precision", "recall", "f1", F.col("support").cast("bigint")) \
              .unionByName(summary.select("clase", "precision", "recall", "f1", F.col("support").cast("bigint")))


def _assemble(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def _numeric(df: DataFrame, features: Sequence[str], label: str | None) -> DataFrame:
    cols = [q(c).cast("double").alias(c) for c in features]
    if label is not None:
        cols.append(q(label).cast("double").alias(label))
    return df.select(*cols)


def linear_regression(train: DataFrame, test: DataFrame, features: Sequence[str], label: str):
    """Least squares with an intercept; returns (model, test predictions with ``prediction``)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                          fitIntercept=True, standardization=False)
    model = Pipeline(stages=[_assemble(features), lr]).fit(_numeric(train, features, label))
    return model, model.transform(_numeric(test, features, label))


def tree_regression(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                    max_depth: int = 4, seed: int = 42):
    """Squared-error regression tree of at most ``max_depth`` levels."""
    dt = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=max_depth, seed=seed,
                               impurity="variance")
    model = Pipeline(stages=[_assemble(features), dt]).fit(_numeric(train, features, label))
    return model, model.transform(_numeric(test, features, label))


def logistic_regression(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                        c: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression with penalty strength ``C``.

    ``0.5 ||w||² + C Σ loss`` equals Spark's mean loss plus
    ``regParam/2 ||w||²`` with ``regParam = 1 / (C n)``; features are not
    standardised, as the penalty is applied to the raw coefficients.
    Predictions carry the class text in ``predicted_label``.
    """
    n = train.count()
    indexer = StringIndexer(inputCol=label, outputCol="__label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="__label", regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, maxIter=max_iter, standardization=False, fitIntercept=True,
                            tol=1e-8)
    cols = [q(f).cast("double").alias(f) for f in features] + [q(label)]
    idx_model = indexer.fit(train.select(q(label)))
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=idx_model.labels)
    model = Pipeline(stages=[idx_model, _assemble(features), lr, back]).fit(train.select(*cols))
    return model, model.transform(test.select(*cols))


def logistic_optimum(train: DataFrame, features: Sequence[str], label: str, c: float = 1.0, tolerance: float = 1e-9,
                     max_steps: int = 100) -> list[float] | None:
    """Intercept and coefficients that minimise ``C`` times the summed log loss plus half the squared coefficients.

    Equal rows are summed up first, so every Newton step is one small aggregation.  The
    steps end when the loss is within ``tolerance`` of its minimum, which the
    Newton decrement bounds.  ``label`` is boolean; rows with a NULL count nowhere.  With one class only
    the intercept is infinite; without rows the result is None.
    """
    rows = train.select(*[q(f).cast("double").alias(f"x{i}") for i, f in enumerate(features, 1)], q(label).cast("double").alias("y")).dropna()
    checkpoint_root(train.sparkSession)
    rows = rows.groupBy(rows.columns).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    classes = {r["y"] for r in rows.select("y").distinct().collect()}
    if len(classes) < 2:
        return [math.inf if classes == {1.0} else -math.inf, *[0.0] * len(features)] if classes else None
    x = [F.lit(1.0), *[F.col(f"x{i}") for i in range(1, len(features) + 1)]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    penalty = np.diag([0.0, *[1.0] * len(features)])

    def measure(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Value, slope and curvature of the objective at ``w``."""
        z = sum((float(v) * f for v, f in zip(w, x)), F.lit(0.0))
        p = 1 / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("y") * z
        at = rows.select("n", *[f.alias(f"f{i}") for i, f in enumerate(x)], loss.alias("loss"), (p - F.col("y")).alias("e"), (p * (1 - p)).alias("v"))
        sums = at.agg(F.sum(F.expr("n * loss")), *[F.sum(F.expr(f"n * e * f{i}")) for i in range(len(x))],
                      *[F.sum(F.expr(f"n * v * f{i} * f{j}")) for i, j in pairs]).first()
        curve = np.zeros((len(x), len(x)))
        for (i, j), v in zip(pairs, sums[1 + len(x):]):
            curve[i, j] = curve[j, i] = v
        return c * sums[0] + w @ penalty @ w / 2, c * np.array(sums[1:1 + len(x)]) + penalty @ w, c * curve + penalty

    w = np.zeros(len(x))
    value, slope, curve = measure(w)
    for _ in range(max_steps):
        step = np.linalg.solve(curve, slope)
        if slope @ step / 2 < tolerance:
            break
        size = 1.0
        while (ahead := measure(w - size * step))[0] > value - size * (slope @ step) / 4 and size > 1e-6:
            size /= 2
        w, (value, slope, curve) = w - size * step, ahead
    return w.tolist()


def segment(df: DataFrame, features: Sequence[str], k: int, name: str, starts: int = 5, seed: int = 42) -> DataFrame:
    """Add ``name``: one of ``k`` segments (from 1) that keep rows close to their segment's mean of ``features``.

    k-means over the distinct points, each weighing as many rows as it has; the best of ``starts``
    starts counts.  Rows with equal features share a segment.  With no more than ``k`` distinct points,
    each is its own segment.
    """
    checkpoint_root(df.sparkSession)
    points = df.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("__n"))
    points = _assemble(features).transform(points).checkpoint(eager=True)
    few = points.select(*features).orderBy(*features).limit(k + 1).collect()
    if len(few) <= k:
        match = [F.when(reduce(Column.__and__, [q(f).eqNullSafe(F.lit(r[f])) for f in features]), F.lit(i)) for i, r in enumerate(few, 1)]
        return df.withColumn(name, F.coalesce(*match, F.lit(None)).cast("int"))
    fits = [KMeans(k=k, seed=seed + i, weightCol="__n", maxIter=40, predictionCol=name).fit(points) for i in range(starts)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    return best.transform(_assemble(features).transform(df)).withColumn(name, F.col(name) + 1).drop("features")


def oversample(df: DataFrame, label: str, order_by: Sequence[str], seed: int = 42) -> DataFrame:
    """Every row once, plus draws with replacement from smaller classes until all classes match the largest.

    Rows are numbered 1..n within their class without a single-task stage;
    each extra draw picks a number from a hash of (seed, class, draw index)
    and is joined to the numbered rows, so draws spread across tasks even
    when one class is most of the data.
    """
    counts = {r[0]: r[1] for r in df.groupBy(q(label)).count().collect()}
    if not counts:
        return df
    target = max(counts.values())
    numbered = with_row_index(df, list(order_by), "__i", group=label)
    spark = df.sparkSession
    out = df
    for cls, n in counts.items():
        extra = target - n
        if extra <= 0 or n == 0:
            continue
        draws = spark.range(extra).select(
            F.lit(cls).alias("__cls"),
            (F.floor(split_fraction([F.lit(cls), F.col("id")], seed) * F.lit(n)) + F.lit(1)).cast("bigint")
            .alias("__pick"))
        picked = (draws.join(numbered, (numbered[label].eqNullSafe(draws["__cls"]))
                             & (numbered["__i"] == draws["__pick"]))
                       .select(*[numbered[c] for c in df.columns]))
        out = out.unionByName(picked)
    return out
