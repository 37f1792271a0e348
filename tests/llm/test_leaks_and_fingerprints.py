import random

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.fingerprints import differing, fingerprint, fingerprint_of, likeness

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def test_edited_copies_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("s", "t", "r", "ven", "dol", "fra")]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(40) for _ in range(20)]
    docs, leaks = [], set()
    for i in range(200):
        body = text(300)
        if i % 4 == 0:
            copy = list(items[i % 20])
            for _ in range(i // 4 % 6):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
            body[100:100] = copy
            leaks.add((i, i % 20))
        docs.append((i, " ".join(body).capitalize() + ".", ""))
    bench = [(i, ", ".join(t), "") for i, t in enumerate(items)] + [(77, None, ""), (78, "ka s", ""), (3, ", ".join(items[3]), "")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(leaks)
    assert all(r.score == 1 for r in found if r.doc_id // 4 % 6 == 0) and min(r.score for r in found) < 1
    blocks = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, ITEMS), block_words=300).collect()
    assert {(r.doc_id, r.item_id) for r in blocks} == leaks


def test_copies_with_edits_all_over_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    changed = ["other" + w if i % 5 == 4 else w for i, w in enumerate(words)]
    widened = [x for i, w in enumerate(words) for x in ([w, f"more{i}"] if i % 2 and i < 38 else [w])]
    docs = [(1, " ".join(changed), ""), (2, " ".join(widened), ""), (3, " ".join(words), ""), (4, " ".join(words[:19]), "")]
    item = spark.createDataFrame([(1, " ".join(words), "")], ITEMS)
    for some in (docs, docs[:1], docs[1:2]):  # with and without an intact copy elsewhere
        found = find_leaks(spark.createDataFrame(some, DOCS), item).collect()
        scores = {1: 25 / 40, 2: 21 / 40, 3: 1}
        assert {r.doc_id: r.score for r in found} == {d: scores[d] for d, _, _ in some if d in scores}


def test_short_items_are_found_only_whole(spark):
    items = [(1, "What is the largest lake?", ""), (2, "Name the longest river of Asia", ""), (3, "Boiling point", ""), (4, "?!", "")]
    docs = [(1, "Well, what is the matter with the longest river of Europe", ""), (2, "He asked: what is the largest lake? Name it.", ""),
            (3, "name the longest river of asia", ""), (4, "the boiling-point of tea", ""), (5, "boiling", "")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 1, 7), (3, 2, 1, 6), (4, 3, 1, 3)]


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, None, ""), (None, "", "")], DOCS)
    items = spark.createDataFrame([(1, "one two three four five six", "")], ITEMS)
    assert find_leaks(docs, items).count() == find_leaks(docs, items.where("false")).count() == find_leaks(docs.where("false"), items).count() == 0


def test_fingerprints_tell_and_locate_edits(spark):
    paragraph = lambda i: " ".join(f"Sentence {i} {j} says something that is long enough to stand alone here." for j in range(4))
    text = "\n".join(paragraph(i) for i in range(12))
    edited = text.replace("Sentence 7 2 says", "Sentence 7 2 denies")
    one, other = fingerprint(text), fingerprint(edited)
    assert one == fingerprint(text) and likeness(one, one) == 1 and differing(one, one) == []
    assert one[:32] != other[:32] and 0.9 < likeness(one, other) < 1
    assert len(differing(one, other)) == 1
    assert likeness(one, fingerprint("Nothing of it.")) == 0
    assert fingerprint(None) == fingerprint("") != fingerprint("\n") != fingerprint(" ")
    rows = spark.createDataFrame([(None,), ("",), (text,)], "text string")
    assert [r[0] for r in rows.select(fingerprint_of(rows.text)).collect()] == [fingerprint(""), fingerprint(""), one]


def test_texts_without_sentences_have_several_passages():
    long = " ".join(f"name{i * i}" for i in range(3000))
    for text in (long, long[:200], long.replace(" ", ""), "la " * 500, "".join(chr(0x4E00 + i * i % 997) for i in range(100))):
        edited = text[:len(text) * 2 // 3] + " and now for something else" * (len(text) // 80)
        assert 0.4 < likeness(fingerprint(text), fingerprint(edited)) < 1
    assert 1 <= len(differing(fingerprint(long), fingerprint(long.replace("name250000 ", "title ")))) <= 3
