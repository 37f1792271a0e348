import random

import pytest

from tidemark.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string"


def brute(rows, min_words):
    """Compare every pair of places line by line."""
    docs = sorted({(r[0], r[1]) for r in rows if r[1] is not None}, key=lambda r: (r[0] is not None, r[0] or 0))
    lines = [(d, i, line) for d, (_, text) in enumerate(docs) for i, line in enumerate(text.split("\n")) if line.split()]
    gone = set()
    for b in range(len(lines)):
        for a in range(b):
            n = words = 0
            while b + n < len(lines) and lines[b + n][0] == lines[b][0] and lines[a + n][0] == lines[a][0] \
                    and lines[a + n][2] == lines[b + n][2]:
                words += len(lines[b + n][2].split())
                n += 1
            if words >= min_words:
                gone |= {(lines[b][0], i) for _, i, _ in lines[b:b + n]}
    texts = {docs[d]: "\n".join(x for i, x in enumerate(docs[d][1].split("\n")) if (d, i) not in gone) for d in range(len(docs))}
    return sorted((str(r[0]), str(texts.get((r[0], r[1])))) for r in rows)


@pytest.mark.parametrize("min_words", [1, 4, 6])
def test_equals_comparison_of_all_places(spark, min_words):
    rng = random.Random(min_words)
    pool = ["a", "b c", "d e f", "", "  ", "g", "h i j k l", *(f"x{i} y" for i in range(9))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 14))), "x") for i in range(25)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_words).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == brute(rows, min_words)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "one two three", "x"), (2, "one two three\nnew", None), (2, "one two three\nnew", "y"), (3, "", "")]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted((str(r.doc_id), str(r.text), r.n_lines, r.removed_lines) for r in got) == [
        ("1", "None", 0, 0), ("2", "new", 2, 1), ("2", "new", 2, 1), ("3", "", 1, 0), ("None", "one two three", 1, 0)]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
