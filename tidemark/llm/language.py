"""Language identification by rank-order profiles.

A profile lists the most frequent character sequences (one to three
characters) of a language by rank.  A document's own list is compared with each
profile: every sequence adds how far its rank is out of place, or the largest
penalty if the profile lacks it.  The nearest profile gives the language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

UNKNOWN = "und"
NO_LETTER = re.compile(r"[\W\d_]+")


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's sequences; runs of anything but letters count as one space."""
    words = NO_LETTER.sub(" ", (text or "").lower()).strip()
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    two = c[:-1] << 21 | c[1:]
    return np.unique(np.concatenate([c, two, two[:-1] << 21 | c[2:]]), return_counts=True)


def top(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent codes, ties by code."""
    return codes[np.lexsort((codes, -counts))[:length]]


def learn_profiles(docs: DataFrame, length: int = 300, sample: int = 2000) -> dict[str, list[int]]:
    """Profiles by ``lang`` from about ``sample`` documents of each language, drawn by a hash of id and text."""
    docs = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return {}
    chance = F.coalesce(*[F.when(F.col("lang") == k, F.lit(sample / n)) for k, n in counts.items()])
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < chance * F.lit(1 << 20)).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                codes, n = sequences(text)
                total.setdefault(lang, Counter()).update(dict(zip(codes.tolist(), n.tolist())))
        for lang, n in total.items():
            yield pd.DataFrame({"lang": lang, "code": list(n.keys()), "n": list(n.values())})

    ranks = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    best = (drawn.mapInPandas(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
                 .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= length).collect())
    profiles: dict[str, list[int]] = {}
    for r in sorted(best, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(r["lang"], []).append(r["code"])
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], length: int = 300) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the whole ``text``.

    ``score`` is 1 for ranks equal to the profile's and 0 if nothing is in
    common.  A text that is NULL or has no letter, and any text when there are
    no profiles, is ``und`` with score 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([c for p in profiles.values() for c in p] or [0], np.int64))
    ranks = np.full((len(known) + 1, max(1, len(langs))), length)
    for j, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = top(*sequences(text), length)
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, own)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != own)] = len(known)
        place = ranks[at]
        apart = np.where(place == length, length, np.abs(place - np.arange(len(own))[:, None])).sum(0)
        return langs[apart.argmin()], 1 - float(apart.min()) / (length * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        found = [nearest(t) for t in texts]
        return pd.DataFrame({"lang_pred": pd.Series([lang for lang, _ in found], dtype=object),
                             "score": pd.Series([score for _, score in found], dtype=float)})

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*rest, guess("text").alias("__guess")).select(*rest, "__guess.*")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by profiles learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return (identify_languages(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
