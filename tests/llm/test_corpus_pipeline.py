import pytest

from corpus_pipeline import STAGES, decontaminate, deduplicate, identify, mix, shard

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PLAIN = "we went down to the river and {} of us sat there until the sun had gone behind the hills again"


def documents(spark, lang="en"):
    """Made-up documents with NULL and repeated ids, texts and sources."""
    texts = [PLAIN.format(n) for n in ("one", "seven", "none")] + ["quite another story about a cat in the old garden", None, "", "12 !"]
    ids = [1, 1, None, None, 4, 5, 6]
    return spark.createDataFrame([(i, t, lang if t and t[0] > "9" else None, "web" if i else None, 1) for i, t in zip(ids, texts)], SCHEMA)


def test_all_documents_pass_without_known_languages(spark):
    assert identify(spark, documents(spark, None), "").count() == 7


def test_documents_with_a_language_pass(spark):
    got = identify(spark, documents(spark), "").collect()
    assert sorted(r.text for r in got) == sorted(r.text for r in documents(spark).collect() if r.lang)
    assert {r.lang for r in got} == {"en"}


def test_one_of_each_group_stays(spark):
    rows = [(1, PLAIN.format("one"), "en", "web", 1)] * 3 + [(None, "quite another story about a cat", "en", None, 1), (None, "and one about a dog", "en", None, 1)]
    got = deduplicate(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert len(got) == 3 and len({r.text for r in got}) == 3


def test_leaks_go(spark, tables):
    item = spark.read.parquet(f"{tables}/sf0.01/benchmark.parquet").where("text is not null").first().text
    docs = documents(spark).unionByName(spark.createDataFrame([(None, "so: " + item, "en", "web", 1)], SCHEMA))
    assert decontaminate(spark, docs, f"{tables}/sf0.01").count() == 7


def test_mix_and_shards_keep_the_columns(spark):
    docs = documents(spark)
    mixed = mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= {r.text for r in docs.collect()}
    assert sorted(r.text or "" for r in shard(spark, docs, "").collect()) == sorted(r.text or "" for r in docs.collect())


@pytest.mark.parametrize("stage", range(5))
def test_no_documents(spark, tables, stage):
    assert STAGES[stage][1](spark, documents(spark).where("false"), f"{tables}/sf0.001").count() == 0
