"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix repeats it.  Among all rates
that meet the word target of each source, entropy balancing takes those
closest to the documents' prior rates: the prior times ``exp(lambda)`` of the
source, at most ``cap``.  The multipliers solve the convex dual by Newton's
method; each iteration is one distributed aggregation.  Rates become whole
copies by systematic rounding along documents sorted by size: a document gets
one more copy where the running sum of rates passes a whole number.  Of a few
starting phases, the ones that bring a source closest to its target are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import fix, inline_table, long_array, word_count
from tidemark.sources.tables import read_table

UNIT = 1_000_000  # rates are whole millionths, so sums don't depend on their order
PHASES = 32


def word_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                 cap: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources sorted by code point (NULL last) weigh ``weights`` in turn and
    divide ``share`` of all words.  None gets over ``cap`` times its own words;
    the excess goes to the others by weight until it fits.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    open_, target = {s for s in order if sizes[s] > 0}, {s: 0.0 for s in order}
    left = share * sum(sizes.values())
    while open_:
        per = left / sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and per * weight[s] > cap * sizes[s]]
        if not full:
            target |= {s: per * weight[s] for s in open_}
            break
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def doubles(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def tilted_rate(multipliers: Sequence[float], cap: float) -> Column:
    """Prior rate times the source's exponential tilt in millionths, at most ``cap``."""
    tilt = F.element_at(doubles([math.exp(m) for m in multipliers]), F.col("__s") + F.lit(1))
    return F.least(F.lit(int(cap * UNIT)), F.round(F.col("__prior") * tilt * F.lit(UNIT)).cast("long"))


def balance(units: DataFrame, targets: Sequence[float], cap: float, iterations: int = 50,
            tolerance: float = 1e-6) -> list[float]:
    """Multipliers of the sources, by Newton's method on the dual.

    The slope of a source's words in its multiplier is the words of its
    documents below the cap.  Steps are at most 2, which also keeps a source
    whose target needs all its documents at the cap from running away.
    """
    at = [0.0] * len(targets)
    for _ in range(iterations):
        rate = tilted_rate(at, cap)
        words = rate * F.col("__words")
        sums = {r["__s"]: r for r in units.groupBy("__s").agg(
            (F.sum(words) / UNIT).alias("f"),
            (F.sum(F.when(rate < F.lit(int(cap * UNIT)), words).otherwise(F.lit(0))) / UNIT).alias("g")).collect()}
        done = True
        for s, target in enumerate(targets):
            f, g = (float(sums[s]["f"] or 0), float(sums[s]["g"] or 0)) if s in sums else (0.0, 0.0)
            if target <= 0 or abs(f - target) <= tolerance * target + UNIT ** -0.5 or (f < target and g == 0):
                continue
            step = (target - f) / g if g > 0 else math.log(target / f)
            at[s] += max(-2.0, min(2.0, step))
            done = False
        if done:
            return at
    raise ArithmeticError(f"the multipliers did not settle in {iterations} iterations")


def cumulated(units: DataFrame, cells: int = 512) -> DataFrame:
    """Add ``__to``: the running sum of fractional rates within a source, larger documents first.

    Documents of one source lie in cells by size class and hash; each cell is
    summed on its own and shifted by the cells before it, so that a source
    with a large part of all documents spans many tasks.
    """
    n = units.groupBy("__s").agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in n) or 1
    salts = {r["__s"]: max(1, round(cells * r["n"] / total)) for r in n}
    salt_of = F.array(*[F.lit(salts.get(s, 1)) for s in range(max(salts, default=0) + 1)])
    units = (units.withColumn("__class", F.floor(F.log2(F.col("__size") + F.lit(1)) * 4).cast("int"))
                  .withColumn("__salt", F.pmod("__hash", F.element_at(salt_of, F.col("__s") + F.lit(1))).cast("int")))
    cell = ["__s", "__class", "__salt"]
    before = Window.partitionBy("__s").orderBy(F.desc("__class"), "__salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (units.groupBy(*cell).agg(F.sum("__part").alias("__sum"))
                   .select(*cell, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__from")))
    inside = Window.partitionBy(*cell).orderBy(F.desc("__size"), "__hash", "__id").rowsBetween(Window.unboundedPreceding, 0)
    return (units.withColumn("__sum", F.sum("__part").over(inside)).join(starts, cell)
                 .withColumn("__to", F.col("__from") + F.col("__sum")).drop("__class", "__salt", "__from", "__sum"))


def crossings(phase: int | Column) -> Column:
    """1 where the running sum, shifted by ``phase``, passes a whole number at this document, else 0."""
    end = F.col("__to") + phase
    return F.floor(end / F.lit(UNIT)) - F.floor((end - F.col("__part")) / F.lit(UNIT))


def mix_documents(docs: DataFrame, size: str = "size", weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  cap: float = 2.0, prior: str | None = None) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to documents with ``doc_id``, ``source`` and ``size``.

    ``copies`` (0 to ``cap``, rounded up) says how often the mix holds the row.
    ``prior`` names a column of relative rates to stay close to (all 1 if not
    given; NULL counts as 1, it may not be negative).  A NULL source is a source
    of its own; rows equal in id, source, size and prior get equal copies;
    documents of size 0 are kept once.
    """
    spark = docs.sparkSession
    docs = docs.drop("copies", "source_size", "target").withColumns({
        "__id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        "__prior": F.coalesce(F.col(prior).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)})
    docs = docs.withColumn("__hash", F.xxhash64("doc_id", "source", size, "__prior"))
    units = fix(docs.groupBy("__id", "__hash").agg(
        F.first("source").alias("source"), F.first(size).alias("__size"), F.first("__prior").alias("__prior"),
        F.sum(size).alias("__words")))
    sizes = {r["source"]: r["n"] for r in units.groupBy("source").agg(F.sum("__words").alias("n")).collect()}
    targets, order = word_targets(sizes, weights, share, cap), sorted(sizes, key=lambda s: (s is None, s or ""))
    table = F.broadcast(inline_table(spark, [{"__source": s, "__s": i, "source_size": sizes[s], "target": targets[s]}
                                             for i, s in enumerate(order)],
                                     "__source string, __s int, source_size bigint, target double"))
    units = units.join(table, F.col("source").eqNullSafe(F.col("__source"))).drop("__source", "source")
    rate = tilted_rate(balance(units, [targets[s] for s in order], cap), cap)
    units = fix(cumulated(units.withColumn("__whole", F.floor(rate / F.lit(UNIT))).withColumn("__part", F.pmod(rate, F.lit(UNIT)))))
    phases = [UNIT * p // PHASES for p in range(PHASES)]
    half = F.pmod("__hash", F.lit(2)).cast("int")
    taken = {(r["__s"], r["h"]): r[2:] for r in units.groupBy("__s", half.alias("h")).agg(
        *[F.sum(F.col("__words") * (F.col("__whole") + crossings(F.lit(p)))) for p in phases]).collect()}
    chosen = []
    for s, source in enumerate(order):  # a phase for each half, so that both together come closest
        one, two = (taken.get((s, h), (0,) * PHASES) for h in (0, 1))
        chosen += min(((i, j) for i in range(PHASES) for j in range(PHASES)),
                      key=lambda p: (abs(one[p[0]] + two[p[1]] - targets[source]), p))
    phase = F.element_at(long_array([phases[c] for c in chosen] or [0]), F.col("__s") * 2 + half + F.lit(1))
    copies = F.when(F.col("__size") == 0, F.lit(1)).otherwise(F.col("__whole") + crossings(phase)).cast("int")
    return (docs.join(units.select("__id", "__hash", copies.alias("copies"), "source_size", "target"), ["__id", "__hash"])
                .drop("__id", "__hash", "__prior"))


def run_mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, next to its source's words and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_documents(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
