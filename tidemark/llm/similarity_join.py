"""Similarity join: link documents whose sets of word n-grams overlap, exactly.

A document's set holds hashes of its n-grams (tokens).  With a Jaccard
similarity of at least ``t``, a set of ``n`` may miss at most ``(1 - t) * n`` tokens of
its partner.  Tokens that one set alone has are certain misses, so:

1.  A fixed part of the token space is counted for all documents.  Whoever has more
    tokens of its own there than it may miss has no partner; that is nearly everyone.
2.  The tokens of the rest are counted in full.  Tokens with the same holders, such
    as those of a stock paragraph, form one class with their number as its
    weight.  Classes are put in order, rare ones first.  A set's prefix, one
    token longer than what it may miss, must share a class with any partner.
3.  Sets behind a class are first compared with the one that holds it earliest,
    the centre of a group of near copies.  That joins most groups at once.
4.  What is still in different groups is indexed by combinations: the first
    classes that two similar sets share follow each other with few misses in between, so prefixes are
    extended, and up to ``MOST`` classes in a row are one key.  Classes whose sets would have
    too many combinations are shared by few of them and stay single.  Only sets with a key in
    common are compared.

Equal sets count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import fix
from tidemark.llm.components import connected
from tidemark.llm.words import in_parts, mix, shingles, word_hashes
from tidemark.sources.tables import read_table


def token_sets(texts: pd.Series, length: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as ascending signed hashes."""
    for words in word_hashes(texts):
        yield np.unique(shingles(words, length).view(np.int64))


MOST = 16  # classes in a combination
COMBINATIONS = 128  # of one set, for one first class


def in_order(held: DataFrame, classes: DataFrame) -> DataFrame:
    """Each set's classes with ``weight`` and ``place``, the number of its tokens before them; tokens of its own come first."""
    mine = Window.partitionBy("node")
    before = mine.orderBy("holders", "class").rowsBetween(Window.unboundedPreceding, -1)
    return (held.join(classes, "token").repartition("node").groupBy("node", "n", "holders", "class").agg(F.count(F.lit(1)).alias("weight"))
                .select("node", "n", "class", "weight", (F.col("n") - F.sum("weight").over(mine) + F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("place")))


def reach(at: np.ndarray, row: tuple[int, int], misses: int) -> range:
    """Classes that can be the next shared one after a combination (last class, weight), given the tokens a set may miss."""
    return range(row[0] + 1, int(np.searchsorted(at, misses + row[1], "right")))


def combinations(sets: DataFrame, percent: int) -> DataFrame:
    """``(key, node, n, place)`` from each set's classes: similar sets share a key."""
    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How long combinations that start with a class can be in each set."""
        for batch in batches:
            found = []
            for r in batch.itertuples():
                at, misses = np.asarray(r.places), r.n * (100 - percent) // 100
                for i in range(int(np.searchsorted(at, misses, "right"))):
                    rows, k = [(i, int(r.weights[i]))], 1
                    while k < MOST and sum(len(reach(at, row, misses)) for row in rows) <= COMBINATIONS:
                        rows = [(j, row[1] + int(r.weights[j])) for row in rows for j in reach(at, row, misses)]
                        k += 1
                    found.append((r.classes[i], k))
            yield pd.DataFrame(found, columns=["class", "k"]).groupby("class", as_index=False).min()

    def frame(found: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(found, columns=["key", "node", "n", "place"])
        return out.assign(key=out["key"].astype("uint64").astype("int64"))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        np.seterr(over="ignore")  # hashes wrap around
        for batch in batches:
            found = []
            for r in batch.itertuples():
                at, misses, codes = np.asarray(r.places), r.n * (100 - percent) // 100, np.asarray(r.classes).view(np.uint64)
                length = {f["class"]: f["k"] for f in r.first}
                for i in range(int(np.searchsorted(at, misses, "right"))):
                    if r.classes[i] not in length:
                        continue
                    rows = [((i, int(r.weights[i])), mix(codes[i]))]
                    for _ in range(length[r.classes[i]] - 1):
                        # Two sets may share no more classes than these, if they are enough.
                        found += [(int(code), r.node, r.n, int(at[i])) for (_, held), code in rows if 100 * held >= percent * r.n]
                        rows = [((j, row[1] + int(r.weights[j])), mix(code + codes[j])) for row, code in rows for j in reach(at, row, misses)]
                    found += [(int(code), r.node, r.n, int(at[i])) for _, code in rows]
                    if len(found) > 1 << 15:  # passed on in parts, as tuples take much memory
                        yield frame(found)
                        found = []
            yield frame(found)

    length = sets.mapInPandas(lengths, "class bigint, k int").groupBy("class").agg(F.min("k").alias("k"))
    first = (sets.select("node", F.explode("classes").alias("class")).join(length, "class")
                 .groupBy("node").agg(F.collect_list(F.struct("class", "k")).alias("first")))
    return sets.join(first, "node").mapInPandas(keys, "key bigint, node bigint, n bigint, place bigint")


def with_sets(docs: DataFrame, length: int, part: float) -> DataFrame:
    """For each document: id, text hash, set size ``n``, ``node`` (equal for equal sets) and the lowest ``part`` of its tokens."""
    top = np.int64(int(part * 2 ** 64) - 2 ** 63)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = list(token_sets(batch.pop("text"), length))
            # The sum of spread hashes names a set whatever its order.
            node = [int((s.view(np.uint64) * (s.view(np.uint64) >> np.uint64(7) | np.uint64(1))).sum().view(np.int64)) for s in found]
            yield batch.assign(n=[len(s) for s in found], node=node, low=[s[:np.searchsorted(s, top)] for s in found])

    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return docs.mapInPandas(sets, f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash bigint, n bigint, node bigint, low array<bigint>")


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(c), F.col("tokens").alias(f"of_{c}")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    return both.where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def may_miss(n: Column, percent: int) -> Column:
    """Tokens a set of ``n`` may lack in a similar one."""
    return F.floor(n * (100 - percent) / 100)


def possible(x: str, y: str, percent: int) -> Column:
    """Whether entries ``x`` and ``y`` can be the first common token of similar sets, by sizes and places."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (100 + percent) * F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place")) >= percent * (n + m)


def with_roots(docs: DataFrame, length: int, percent: int, part: float = 0.25) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, set size ``n`` and ``root``, equal within a group and whatever the ids.

    Documents without words have no group; their ``root`` means nothing.
    """
    rows = fix(with_sets(docs, length, part))
    low = rows.select("node", F.explode("low").alias("token"))
    alone = (low.groupBy("token").agg(F.min("node").alias("node"), F.max("node").alias("other"))
                .where("node = other").groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    nodes = rows.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.min("text_hash").alias("text_hash"))
    left = fix(nodes.join(alone, "node", "left").where(
        (may_miss(F.col("n") + 1, percent) > 0) & (F.coalesce("own", F.lit(0)) <= may_miss(F.col("n"), percent))))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            yield batch.assign(tokens=list(token_sets(batch.pop("text"), length)))

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(left.select("text_hash", "node", "n"), "text_hash")
    texts = texts.groupBy("text_hash").agg(F.first("node").alias("node"), F.first("n").alias("n"), F.first("text").alias("text"))
    sets = fix(texts.select("node", "n", "text").mapInPandas(tokens, "node bigint, n bigint, tokens array<bigint>"))

    held = sets.select("node", "n", F.explode("tokens").alias("token"))
    classes = held.groupBy("token").agg(F.count(F.lit(1)).alias("holders"), F.bit_xor(F.xxhash64("node")).alias("one"),
                                        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two"))
    classes = classes.where("holders > 1").select("token", "holders", F.xxhash64("holders", "one", "two").alias("class"))
    index = fix(in_order(held, classes).where(F.col("place") <= may_miss(F.col("n"), percent)).select(F.col("class").alias("token"), "node", "n", "place"))

    # Stored, as below, so that Spark can split a frequent token in the join.
    first = fix(index.groupBy("token").agg(F.min(F.struct("place", "node", "n")).alias("y")))
    near = index.alias("x").join(first, "token").where(F.col("x.node") != F.col("y.node")).where(possible("x", "y", percent))
    links = fix(compared(near.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(),
                         sets, percent))
    roots = connected(links)

    open_ = index.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = fix(open_.groupBy("token").agg(F.min("root").alias("one"), F.max("root").alias("two"), F.min("n").alias("least"),
                                           F.max(F.col("n") - F.col("place")).alias("most")).where("one < two").drop("one", "two"))
    # An entry stays if the smallest set, or the fullest rest, behind its token could still be similar.
    rest = F.least(F.col("n") - F.col("place"), F.col("most"))
    open_ = fix(open_.join(mixed, "token").where((100 + percent) * rest >= percent * (F.col("n") + F.col("least"))).select("node", "root").distinct())
    lists = in_order(held.join(open_, "node", "left_semi"), classes).groupBy("node", "n").agg(
        F.array_sort(F.collect_list(F.struct("place", "class", "weight"))).alias("in_order"))
    lists = fix(lists.select("node", "n", *[F.col(f"in_order.{c}").alias(name) for c, name in
                                            (("place", "places"), ("class", "classes"), ("weight", "weights"))]))
    keys = fix(combinations(lists, percent).join(open_, "node"))
    mixed = keys.groupBy("key").agg(F.min("root").alias("one"), F.max("root").alias("two")).where("one < two").select("key")
    keys = fix(keys.join(mixed, "key"))
    more = keys.alias("x").join(keys.alias("y"), "key").where(F.col("x.node") < F.col("y.node")) \
               .where(F.col("x.root") != F.col("y.root")).where(possible("x", "y", percent))
    more = compared(more.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, percent)
    roots = connected(links.union(more))

    return rows.drop("low").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).drop("node")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80, part: float = 0.25) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash``.

    Documents link when the Jaccard similarity of their sets of ``length``-word
    n-grams is at least ``percent`` hundredths; ``component_id`` is the smallest
    ``doc_id`` reachable by links.  A text with fewer words counts as one n-gram; a
    text without words, or NULL, links with nothing.  A-Z equals a-z.
    Repeated rows stay; NULL ids count as larger than any other.
    """
    rows = with_roots(docs, length, percent, part)
    ids = fix(rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("smallest")))
    return rows.join(ids, "root", "left").select("doc_id", F.col("n").alias("n_shingles"),
                                                 F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"), "text_hash")


def keep_one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of similar ones, all columns kept.

    Ids may be NULL, which counts as larger than any other, or repeat.  Rows equal
    in id and text count as one.  Documents without words are no copies of each
    other and stay.
    """
    key = lambda id_: F.coalesce(F.concat(F.lit("="), id_.cast("string")), F.lit("")).alias("__id")
    rows = with_roots(docs, length, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    kept = rows.where("n > 0").groupBy("root").agg(first).select(key(F.col("first.doc_id")), F.col("first.text_hash").alias("__hash"))
    kept = kept.union(rows.where("n = 0").select(key(F.col("doc_id")), F.col("text_hash").alias("__hash")))
    return (docs.withColumns({"__id": key(F.col("doc_id")), "__hash": F.xxhash64("text")}).join(kept, ["__id", "__hash"], "left_semi")
                .dropDuplicates(["__id", "__hash"]).drop("__id", "__hash"))


def run_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents linked by a similarity of 0.85 or more over four-word n-grams."""
    return similar_groups(read_table(spark, folder, "documents"), length=4, percent=85)
