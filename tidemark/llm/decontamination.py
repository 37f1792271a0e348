"""Benchmark decontamination: find documents that hold benchmark items, also edited ones.

A passage is aligned with an item by the Smith-Waterman method over words, which
scores copies with changed, added or missing words: matches less edits.  Each
edit parts at most one pair of neighbouring matches, so a copy of score ``s``
still has ``s - 1`` of the item's word pairs.  An item's seeds are its pairs that
the corpus holds least often, one more than a copy can lack; only passages
around a seed that have enough of all pairs are aligned.  In short items a few
common words would reach the score, so they must match whole, word for word.
Items go to the executors in blocks of bounded size, each block against all
documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import BARE, shingles, word_hashes
from tidemark.sources.tables import read_table

PAIR = 2
LEAST = 3  # lower alignment scores tell nothing


class Items:
    """A block of benchmark items as word hashes with an index of their seeds, at first all word pairs.

    Items of fewer than ``min_words`` words are kept apart: ``whole`` has their length, hashes and the ids by hash.
    """

    def __init__(self, items: list[tuple[object, str]], min_score: float, min_words: int):
        hashed = list(zip((i for i, _ in items), word_hashes((text for _, text in items), BARE)))
        short: dict[int, dict[int, list[object]]] = {}
        for i, item in hashed:
            if len(item) < min_words:
                short.setdefault(len(item), {}).setdefault(int(shingles(item, len(item))[0]), []).append(i)
        self.whole = [(length, np.array(sorted(ids), np.uint64), ids) for length, ids in short.items()]
        self.ids = [i for i, item in hashed if len(item) >= min_words]
        self.words = [item for _, item in hashed if len(item) >= min_words]
        self.least = [max(LEAST, math.ceil(min_score * len(item))) for item in self.words]
        self.pairs = [shingles(item, PAIR) for item in self.words]
        self.index(np.concatenate([*self.pairs, np.empty(0, np.uint64)]), np.repeat(np.arange(len(self.pairs)), np.array([len(p) for p in self.pairs], np.int64)))

    def index(self, code: np.ndarray, of: np.ndarray) -> None:
        """Set the seeds: codes, ascending, and the item of each."""
        order = np.lexsort((of, code))
        self.code, self.of = code[order], of[order]
        self.flags = np.zeros(1 << max(16, 4 + len(code).bit_length()), bool)
        self.flags[code & np.uint64(len(self.flags) - 1)] = True

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Where ``codes`` holds a seed.  A table of flags rules most places out first."""
        at = np.flatnonzero(self.flags[codes & np.uint64(len(self.flags) - 1)])
        low = np.minimum(np.searchsorted(self.code, codes[at]), max(0, len(self.code) - 1))
        return at[self.code[low] == codes[at]] if len(at) else at

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Keep those seeds of each item that the corpus holds least often, one more than a copy can lack."""
        n = np.array([counts.get(c, 0) for c in self.code.astype(np.int64).tolist()], np.int64)
        order = np.lexsort((self.code, n, self.of))
        of = self.of[order]
        rank = np.arange(len(order)) - np.searchsorted(of, of)
        enough = np.array([len(item) - least + 1 for item, least in zip(self.words, self.least)], np.int64)
        keep = order[rank < enough[of]]
        self.index(self.code[keep], self.of[keep])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the end of its passage; 1 for a match, -1 for a change or gap."""
    columns = np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + columns) - columns, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
        above = row
    return best, end


def leaks(items: Items, words: np.ndarray) -> Iterator[tuple[object, float, int]]:
    """Items found in the words of a text: id, score (1: whole and unchanged) and the word after the passage."""
    for length, short, ids in items.whole:
        runs = shingles(words, length) if length <= len(words) else words[:0]
        at = np.flatnonzero(short[np.minimum(np.searchsorted(short, runs), len(short) - 1)] == runs)
        for code, first in zip(*(x.tolist() for x in np.unique(runs[at], return_index=True))):
            yield from ((i, 1.0, int(at[first]) + length) for i in ids[code])
    codes = shingles(words, PAIR)
    places = items.places(codes)
    low, high = (np.searchsorted(items.code, codes[places], side) for side in ("left", "right"))
    hits: dict[int, list[int]] = {}
    for place, i, j in zip(places.tolist(), low.tolist(), high.tolist()):
        for item in items.of[i:j].tolist():
            hits.setdefault(item, []).append(place)
    for item, at in hits.items():
        own = items.words[item]
        least, best = items.least[item], (0, 0)
        reach = 2 * len(own)
        spans: list[list[int]] = []
        for place in at:  # passages around the seeds, joined where they overlap
            if spans and place - reach <= spans[-1][1]:
                spans[-1][1] = place + reach
            else:
                spans.append([max(0, place - reach), place + reach])
        for start, stop in spans:
            if np.isin(items.pairs[item], codes[start:stop]).sum() >= least - 1:
                score, end = align(own, words[start:stop])
                best = max(best, (score, start + end))
        if best[0] >= least:
            yield items.ids[item], best[0] / len(own), best[1]


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5,
               min_words: int = 7, block_words: int = 2_000_000) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, score, end_word.

    ``score`` is the alignment score per word of the item.  Items of fewer than
    ``min_words`` words are found only whole and unchanged; those without words,
    NULL among them, are passed over.  ASCII case and punctuation don't matter.
    Documents without text hold nothing.  Items equal in id and text count once,
    repeated documents give repeated rows.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, score double, end_word bigint"
    docs = docs.select("doc_id", "text").where("text is not null")
    size = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    items = benchmark.select("item_id", "text").distinct().where(size > 0)
    blocks = -(-(items.agg(F.sum(size)).first()[0] or 0) // block_words)
    out = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = Items(sorted(((r["item_id"], r["text"]) for r in chosen), key=str), min_score, min_words)

        def count(batches: Iterator[pd.DataFrame], found: Items = found) -> Iterator[pd.DataFrame]:
            total: Counter[int] = Counter()
            for words in word_hashes((t for batch in batches for t in batch["text"]), BARE):
                codes = shingles(words, PAIR)
                total.update(codes[found.places(codes)].astype(np.int64).tolist())
            yield pd.DataFrame({"code": list(total.keys()), "n": list(total.values())}, dtype="int64")

        counts = docs.select("text").mapInPandas(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
        found.keep_rarest({r["code"]: r["n"] for r in counts.collect()})

        def search(batches: Iterator[pd.DataFrame], found: Items = found) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc, *leak) for doc, words in zip(batch["doc_id"], word_hashes(batch["text"], BARE))
                        for leak in leaks(found, words)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "end_word"])

        out = out.unionByName(docs.mapInPandas(search, schema))
    return out


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item, whole or edited, with the item and the alignment score."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
