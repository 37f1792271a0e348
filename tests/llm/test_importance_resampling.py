import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidemark.llm import importance_resampling
from tidemark.llm.importance_resampling import resample, run_resample_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    """Buckets of all runs of one to three words, the plain way."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def plain_resample(docs, target, percent=5):
    have = Counter(b for _, text in docs for b in plain_features(text)[1])
    want = Counter(b for text in target for b in plain_features(text)[1])
    s, t = sum(have.values()), sum(want.values())
    gain = [math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    out, able = {}, []
    for key, text in docs:
        n, buckets = plain_features(text)
        h = int(sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        out[key] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        able += [(-out[key][2], key)] * (n >= 20)
    for rank, (_, key) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[key][3] = rank
    return out


def values(df):
    return {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in df.collect()}


def test_whole_table_equals_plain_version(spark, tables):
    folder = f"{tables}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
    assert values(run_resample_documents(spark, folder)) == plain_resample(docs, target)


@pytest.mark.parametrize("block", [1, 7, 1 << 17])
def test_blocks_do_not_change_features(monkeypatch, block):
    monkeypatch.setattr(importance_resampling, "BLOCK", block)
    for text in (None, "", " ,. ", "One", "É x1-İ_ß\0a  b\n\nc ÀB 日本 語", "ab " * 40, "z" * 50):
        parts = list(importance_resampling.feature_hashes(text))
        n, buckets = plain_features(text)
        assert sum(k for k, _ in parts) == n
        assert sorted(c % 10_000 for _, codes in parts for c in codes.tolist()) == sorted(buckets)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "word " * 30, "c"), (3, "word " * 30, "c"), (None, "other " * 25, "d"), (5, "short text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    target = spark.createDataFrame([("word " * 60,), (None,)], "text string")
    got = resample(docs, target, percent=50).orderBy("rank").where("rank is not null").collect()
    assert [(r.doc_id, r["rank"]) for r in got] == [(3, 1)]
    assert resample(docs, target, percent=100).where(F.col("rank") > 0).count() == 3
    assert resample(docs, target).count() == len(rows)
    assert resample(docs.where("false"), target).count() == 0
