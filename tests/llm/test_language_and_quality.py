from collections import defaultdict

from tidemark.llm.language import identify_languages, learn_profiles, run_identify_languages
from tidemark.llm.quality import learn_quality, run_score_quality, score_quality
from tidemark.sources.tables import read_table


def test_languages_of_held_out_documents(spark, tables):
    lang = {r.doc_id: r.lang for r in read_table(spark, f"{tables}/sf0.01", "documents").collect()}
    out = [r for r in run_identify_languages(spark, f"{tables}/sf0.01").collect() if r.held_out]
    assert len(out) > 150 and all(0 <= r.score <= 1 for r in out)
    assert sum(r.lang_pred == lang[r.doc_id] for r in out) > 0.98 * len(out)


def test_odd_texts_and_no_profiles(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "12 -- !", "x"), (4, "la maison", "fr"), (5, "a" * 200_000, None)],
                                 "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}
    profiles = learn_profiles(docs.where("doc_id = 4"))
    got = {r.doc_id: r for r in identify_languages(docs.withColumn("score", docs.text), profiles).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "fr", "fr"]
    assert got[4].score == 1 and got[1].score == 0
    assert learn_profiles(docs.where("false")) == {}


def test_quality_of_held_out_documents(spark, tables):
    quality = {r.doc_id: r.quality for r in read_table(spark, f"{tables}/sf0.1", "labels").collect()}
    right = defaultdict(list)
    for r in run_score_quality(spark, f"{tables}/sf0.1").collect():
        if r.held_out and r.doc_id in quality:
            right[quality[r.doc_id]].append(r.predicted == quality[r.doc_id])
    assert sum(right[1]) > 0.97 * len(right[1]) and sum(right[0]) > 0.85 * len(right[0])


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(None, None), (1, "x"), (1, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()} == {0.5}
    none = docs.where("false")
    assert score_quality(none, learn_quality(none, labels)).count() == 0


def test_quality_with_repeated_rows(spark):
    docs = spark.createDataFrame([(i % 20, "good words here" if i % 20 < 10 else "$$$ 111") for i in range(60)] + [(None, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 5)) for i in [*range(5), *range(15, 20)]] * 2, "doc_id long, quality int")
    got = {r.text: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert got["good words here"] > 0.5 > got["$$$ 111"]


def test_quality_when_all_documents_are_labelled(spark):
    docs = spark.createDataFrame([(i, f"good words here {i}" if i % 2 else f"$$$ {i}!!") for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    got = score_quality(docs, learn_quality(docs, labels)).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in got)
