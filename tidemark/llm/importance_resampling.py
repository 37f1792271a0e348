"""Importance resampling: draw the documents that look most like a target collection.

Texts are cut into words by an untrained tokenizer rule; every run of one to
three neighbouring words is a feature and falls into a bucket by its CRC-32.  A
bucket that is more common in the target than in the documents has a positive
gain.  A document's weight is the sum of its features' gains; seeded noise on
top (Gumbel's) makes the highest scores a weighted draw without replacement.

Each text is cut once: its bucket numbers, two bytes a feature, are stored in
the shared checkpoint folder and serve the counts as well as the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tidemark.llm.common import fix
from tidemark.operators.identifiers import with_row_index
from tidemark.sources.tables import read_table

# Words are runs of digits, a-z and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000  # bucket numbers are stored in two bytes, so 65,536 at most
BLOCK = 1 << 17  # bytes cut into words at a time, which bounds the memory for very long texts


def feature_hashes(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Number of new words and CRC-32 of the features that end in them, block by block."""
    data = (text or "").encode("utf-8", "replace").lower()  # of bytes, so only A-Z change
    split, gap = Split(Regex(BETWEEN_WORDS), "removed"), re.compile(BETWEEN_WORDS.encode())
    at, before = 0, []
    while at < len(data):
        cut = gap.search(data, at + BLOCK)
        block = data[at:cut.start() if cut else len(data)]
        # One character for each byte, so the words' offsets are places in the block.
        spans = [span for _, span in split.pre_tokenize_str(block.decode("latin-1"))]
        words = before + [block[start:end] for start, end in spans]
        more = [b" " + w for w in words]
        # A run's checksum continues that of the run without its last word.
        one = list(map(crc32, words, repeat(0)))
        two = list(map(crc32, more[1:], one))
        three = list(map(crc32, more[2:], two))
        n = len(spans)
        if n:
            yield n, np.array(one[-n:] + two[-n:] * (len(words) > 1) + three[-n:] * (len(words) > 2), np.uint32)
        at += max(1, len(block))
        before = words[-2:]


def bucket_features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``features``: all its features' bucket numbers, two bytes each."""
    @F.pandas_udf("n_words long, features binary")
    def cut(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            parts = list(feature_hashes(text))
            rows.append((sum(n for n, _ in parts), b"".join((codes % buckets).astype("<u2").tobytes() for _, codes in parts)))
        return pd.DataFrame(rows, columns=["n_words", "features"])

    rest = [c for c in docs.columns if c not in ("text", "n_words", "features")]
    return docs.select(*rest, cut("text").alias("__cut")).select(*rest, "__cut.*")


def count_buckets(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket; a task sends one row per bucket at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features, "<u2"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, np.int64)
    for r in featured.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, smoothed by one."""
    s_all, t_all, n = float(documents.sum()), float(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(key: str) -> int:
    """Thousandths of a Gumbel-distributed number that depends on ``key`` alone."""
    u = (int(sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(u)))


def score_documents(featured: DataFrame, gain: np.ndarray, seed: int = 42) -> DataFrame:
    """Replace ``features`` by ``n_features``, ``weight`` and ``score`` (weight plus noise from seed and ``doc_id``)."""
    @F.pandas_udf("n_features long, weight long, score long")
    def weigh(ids: pd.Series, features: pd.Series) -> pd.DataFrame:
        rows = []
        for key, data in zip(ids, features):
            at = np.frombuffer(data, "<u2")
            weight = int(gain[at].sum())
            rows.append((len(at), weight, weight + noise(f"{seed}:{key}")))
        return pd.DataFrame(rows, columns=["n_features", "weight", "score"])

    rest = [c for c in featured.columns if c not in ("features", "n_features", "weight", "score")]
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return featured.select(*rest, weigh(key, "features").alias("__w")).select(*rest, "__w.*")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """Rank the ``percent`` % of ``docs`` drawn for their likeness to ``target`` (both with ``text``).

    Returns every row of ``docs`` without its text, with ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the highest score,
    NULL if not drawn.  Texts of fewer than ``min_words`` words are never drawn and don't
    count towards the percentage.  Ties go to the smaller ``doc_id``.  A NULL
    text is empty and weighs 0; repeated rows count each time; rows without a
    ``doc_id`` share one noise value; an empty table gives an empty result.
    Columns of ``docs`` named like those of the result are replaced.
    """
    featured = fix(bucket_features(docs.drop("rank"), buckets))
    gain = gains(count_buckets(featured, buckets), count_buckets(bucket_features(target.select("text"), buckets), buckets))
    long_enough = F.col("n_words") >= min_words
    scored = fix(score_documents(featured, gain, seed).withColumn("__short", ~long_enough).withColumn("__down", -F.col("score")))
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = with_row_index(scored, ["__short", "__down", "doc_id"], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("__short", "__down")


def run_resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the 5 % drawn that look most like the benchmark's texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (resample(docs, read_table(spark, folder, "benchmark"))
            .select("doc_id", "n_features", "weight", "score", "rank"))
