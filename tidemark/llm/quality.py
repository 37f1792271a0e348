"""Quality classifier by positive-unlabelled learning.

Trusted good documents and unlabelled web text are enough to learn from: with
the share of good documents (the class prior) known, the risk on bad documents
is the risk on unlabelled text minus the good documents' part of it.  That
difference may not fall below zero, which keeps the model from overfitting.  The
model is logistic over the make-up of the text: kinds of characters, word
repetition and lengths, with their squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language import held_out
from tidemark.sources.tables import read_table

# Kinds of bytes in UTF-8: other, space, line end, lower case, upper case, digit, full stop or comma,
# ! or ?, bar, quotes and brackets, signs, other punctuation, non-ASCII.
KINDS = np.zeros(256, np.uint8)
for kind, chars in enumerate([" \t", "\n\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,",
                              "!?", "|", "'\"()[]{}<>", "#$%&*@^~+=\\/", "-_:;`"], 1):
    KINDS[list(chars.encode())] = kind
KINDS[128:] = 12


def features(text: str | None) -> np.ndarray:
    """Shares of character kinds, repetition of words and lines, word length and text length."""
    data = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=13) / max(1, len(data))
    words, lines = (text or "").split(), (text or "").split("\n")
    n = len(words)
    return np.array([*np.sqrt(kinds), len(set(words)) / max(1, n) ** 0.8, len(set(lines)) / len(lines),
                     min(20.0, len(data) / max(1, n)) / 20, np.log1p(n) / 10])


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([z, z * z, np.ones((len(z), 1))]) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05,
        decay: float = 1e-4) -> Model:
    """Minimise the non-negative unbiased risk with logistic loss, by Adam over all rows.

    Where the estimated risk on bad documents is negative, a step undoes it
    instead of lowering the whole risk.
    """
    both = np.vstack([good, unlabelled])
    model = Model(both.mean(0), both.std(0) + 1e-3, np.zeros(2 * both.shape[1] + 1))
    basis = lambda x: np.hstack([z := np.clip((x - model.mean) / model.scale, -8, 8), z * z, np.ones((len(z), 1))])
    p, u = basis(good), basis(unlabelled)
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        mp, mu = np.clip(p @ model.weights, -30, 30), np.clip(u @ model.weights, -30, 30)
        sp, su = 1 / (1 + np.exp(-mp)), 1 / (1 + np.exp(-mu))
        bad_risk = np.logaddexp(0, mu).mean() - prior * np.logaddexp(0, mp).mean()
        bad_slope = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        slope = -bad_slope if bad_risk < 0 else bad_slope + prior * (p.T @ (sp - 1)) / len(p)
        slope = slope + decay * model.weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        model.weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Model:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    The class prior is the share of good among all labelled documents.  The
    model is fitted on about ``sample`` good documents and ``sample`` of all
    documents, whose labels don't count, drawn by a hash of the id.  Only ids meet the labels; the drawn ones, bounded
    by ``sample``, are then broadcast to the texts.  Of rows with one id, one
    counts; rows without an id are not drawn.  Without good
    documents, the score is the prior for every text.
    """
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    kinds = F.array(F.lit("unlabelled"), F.when(F.col("quality") == 1, "good").when(F.col("quality").isNotNull(), "bad"))
    ids = docs.select("doc_id").where("doc_id is not null").distinct().join(labels, "doc_id", "left")
    ids = ids.select("doc_id", F.explode(F.array_compact(kinds)).alias("kind"))
    n = {r["kind"]: r["count"] for r in ids.groupBy("kind").count().collect()}
    prior = (n.get("good", 0) + 1) / (n.get("good", 0) + n.get("bad", 0) + 2)
    width = len(features(""))
    if not n.get("good"):
        return Model(np.zeros(width), np.ones(width), np.array([*np.zeros(2 * width), np.log(prior / (1 - prior))]))
    chance = F.when(F.col("kind") == "good", sample / n["good"]).when(F.col("kind") == "unlabelled", sample / n["unlabelled"])
    drawn = ids.where(F.pmod(F.xxhash64("doc_id", "kind"), F.lit(1 << 20)) < chance * F.lit(1 << 20))
    make_up = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts], dtype=object), "array<double>", F.PandasUDFType.SCALAR)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "kind", make_up("text").alias("x"))
    rows = sorted((r["kind"], r["x"]) for r in texts.groupBy("doc_id", "kind").agg(F.min("x").alias("x")).collect())
    part = lambda kind: np.array([x for k, x in rows if k == kind]).reshape(-1, width)
    return fit(part("good"), part("unlabelled"), prior)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``: the chance (0 to 1) that the whole ``text`` is good.  NULL counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(len(texts), -1)))

    return docs.withColumn("score", score("text"))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    model = learn_quality(docs.where("not held_out"), read_table(spark, folder, "labels"))
    return score_quality(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
