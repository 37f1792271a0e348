import random
import re

from corpus_pipeline import decontaminate
from tidemark.llm import similarity_join
from tidemark.llm.similarity_join import keep_one_of_each_group, similar_groups

SCHEMA = "doc_id long, text string, n long"


def brute(rows, length, percent):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()

    sets = [grams(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(d for (d, _), h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((d, len(s), smallest[g]) for (d, _), s, g in zip(rows, sets, group))


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choices(vocabulary, k=30))
    rows = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 120, 300]))
        for copy in range(30 if family < 3 else 6):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + len(words) // 15)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            words = words[:len(words) - rng.choice([0, 0, 0, len(words) // 8])]
            rows.append((len(rows) * 7 % 1009, " ".join(words).upper() if copy % 5 == 0 else "\n".join(words)))
    rows += [(2000 + i, line + " " + " ".join(rng.choices(vocabulary, k=20))) for i in range(40)]
    rows += [(3000, None), (3001, ""), (3002, " \n"), (3003, "one"), (3004, "ONE")]
    for length, percent in ((4, 85), (5, 80)):
        got = similar_groups(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), length, percent).collect()
        assert sorted(tuple(r[:3]) for r in got) == brute(rows, length, percent)


def test_odd_rows(spark):
    rows = [(None, "a b", 1), (5, "a b", 1), (5, "a b", 1), (7, None, None)]
    got = similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r[:3]) for r in got), key=str) == [(5, 1, 5), (5, 1, 5), (7, 0, 7), (None, 1, 5)]
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_null_and_repeated_ids_lose_no_text(spark, scratch_dir):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, text("a"), 1), (None, text("b"), 1), (None, text("c"), 1), (4, text("d"), 1), (4, text("e"), 1),
            (4, text("f"), 1), (None, text("f") + " more", 1), (9, text("b"), 1), (None, None, 1), (4, "", 1), (4, text("e"), 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_one_of_each_group(docs)
    expected = {(None, text("a")), (9, text("b")), (None, text("c")), *((4, text(x)) for x in "def"), (None, None), (4, "")}
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert set(got) == expected and len(got) == len(expected)

    items = [("one", text("a")), ("two", text("e"))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = [(r.doc_id, r.text) for r in decontaminate(spark, docs, scratch_dir).collect()]
    assert sorted(clean, key=str) == sorted(((d, t) for d, t, _ in rows if t not in (text("a"), text("e"))), key=str)


def test_stock_paragraphs_cause_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    stock = [" ".join(rng.choices([f"w{i}" for i in range(3000)], k=40)) for _ in range(24)]
    rows = [(i, "\n".join(rng.sample(stock, 12)) + f" own{i} word{i}", 0) for i in range(300)]
    rows += [(1000 + i, text + " more", 0) for i, text, _ in rows[:10]]
    pairs = []
    plain = similarity_join.compared
    monkeypatch.setattr(similarity_join, "compared", lambda p, sets, percent: (pairs.append(p.count()), plain(p, sets, percent))[1])
    got = {r.doc_id: r.component_id for r in similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[1000 + i] == got[i] for i in range(10))
    assert pairs[0] < 15 * len(rows) and pairs[1] < 0.08 * len(rows) ** 2 / 2
