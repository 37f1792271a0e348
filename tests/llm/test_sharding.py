from collections import defaultdict

from tidemark.llm.sharding import run_shard_documents, shard_documents

SCHEMA = "doc_id long, text string, shard string"


def held(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    return [sum(r["size"] for r in part) for part in shards.values()], shards


def test_hot_text_is_split_and_other_copies_stay_together(spark):
    rows = [(i, "hot " * 25, "") for i in range(3000)] + [(10_000 + i, f"copy {i // 3} " * (5 + i % 3 * 0), "") for i in range(6000)]
    out = shard_documents(spark.createDataFrame(rows, SCHEMA), 8).collect()
    sizes, _ = held(out)
    assert len(out) == 9000 and len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)
    where = defaultdict(set)
    for r in out:
        where[r.text].add(r.shard)
    assert len(where.pop("hot " * 25)) > 1
    assert all(len(s) == 1 for s in where.values())


def test_odd_rows(spark):
    rows = [(None, None, "x"), (None, None, "x"), (1, "", None), (1, "a" * 100_000, None), (2, "é", "x")]
    out = shard_documents(spark.createDataFrame(rows, SCHEMA), 3).collect()
    held(out)
    assert sorted(r["size"] for r in out) == [16, 16, 16, 18, 100_016]
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_documents_of_the_table(spark, tables):
    out = run_shard_documents(spark, f"{tables}/sf0.01").collect()
    sizes, shards = held(out)
    assert set(shards) == set(range(40)) and len(out) == len({r.doc_id for r in out}) == 1000
    assert max(sizes) < 1.05 * min(sizes)


def test_equal_texts_of_the_table_share_a_shard(spark, tables):
    for folder in ("sf0.01", "sf0.1"):
        out = run_shard_documents(spark, f"{tables}/{folder}").collect()
        where, size = defaultdict(set), defaultdict(int)
        for r in out:
            where[r.text_crc32, r["size"]].add(r.shard)
            size[r.text_crc32, r["size"]] += r["size"]
        assert max(size.values()) < sum(size.values()) / 40  # so none has to be split
        assert all(len(s) == 1 for s in where.values())
