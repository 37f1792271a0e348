from collections import defaultdict

import pytest

from tidemark.llm.mixing import mix_documents, run_mix_documents, word_targets

SCHEMA = "doc_id long, source string, size long, liked double, copies string"


def test_targets_reshare_the_excess():
    assert word_targets({"a": 100, None: 100, "b": 100}, (5, 2, 1), 1.5, 2) == pytest.approx(
        {"a": 200, "b": 250 * 2 / 3, None: 250 / 3})
    assert word_targets({"a": 0, "b": 10}, (5, 2, 1), 3, 2) == {"a": 0, "b": 20}
    assert word_targets({}) == {}


def test_rates_meet_targets_and_follow_priors(spark):
    rows = [(i, "ab"[i % 4 == 0], 50 + i % 97, 3.0 if i % 10 < 5 else 0.5, None) for i in range(4000)]
    out = mix_documents(spark.createDataFrame(rows, SCHEMA), prior="liked", weights=(1, 3), share=0.8).collect()
    taken, copies = defaultdict(int), defaultdict(list)
    for r in out:
        taken[r.source, r.target] += r.copies * r["size"]
        copies[r.source, r.liked].append(r.copies)
    assert all(words == pytest.approx(target, rel=0.002) for (_, target), words in taken.items())
    mean = {k: sum(v) / len(v) for k, v in copies.items()}
    # Below the cap, rates keep the ratio of the priors.
    assert mean["a", 3.0] / mean["a", 0.5] == pytest.approx(6, rel=0.2)
    assert max(r.copies for r in out) <= 2


def test_odd_rows(spark):
    rows = [(None, None, 5, None, "x"), (None, None, 5, None, "x"), (1, "a", 0, 1.0, None), (2, "a", 10, 1.0, None)]
    out = mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 4 and {r.copies for r in out if r["size"] == 0} == {1}
    assert len({r.copies for r in out if r.doc_id is None}) == 1
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_documents_of_the_table(spark, tables):
    out = run_mix_documents(spark, f"{tables}/sf0.01").collect()
    assert len(out) == 1000 and all(r.taken <= 2 * r["size"] for r in out)
    taken, target = defaultdict(int), {}
    for r in out:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
    again = run_mix_documents(spark, f"{tables}/sf0.01").collect()
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, again), key=str)
