"""Line deduplication: delete later copies of line runs that the corpus repeats.

Each document is a sequence of line ids, and each of its lines starts a suffix of
that sequence.  Prefix doubling ranks the suffixes of the whole corpus by their first
1, 2, 4, ... lines: pairs of ranks, that of a suffix and that of the suffix so many lines
on, are put in order to rank them by twice as many lines.  Suffixes whose prefix occurs
once leave the ranking, so later steps hold repeated text only.

Suffixes that share their first n lines lie side by side in the suffix array.  Such a common-prefix
interval has one pair of ranks: by the first and by the last 2^k of the n lines, where 2^k is the
largest power of two up to n.  In each interval the first suffix of the corpus keeps its lines;
later ones lose them.  Intervals of the shortest runs that count cover every longer run,
so doubling ends at the most lines that such a run can have, whatever the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, fix
from tidemark.sources.tables import read_table


def suffixes(docs: DataFrame) -> DataFrame:
    """One row per line with words: its number ``at`` among these lines, its ``words``, its id as ``left`` and ``right``."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    return docs.select("__doc", F.posexplode(lines).alias("at", "line")).select(
        "__doc", "at", F.regexp_count("line", F.lit(WORD)).alias("words"),
        F.xxhash64("line").alias("left"), F.hash("line").cast("long").alias("right"))


def ranked(rows: DataFrame) -> DataFrame:
    """Rows whose pair (``left``, ``right``) occurs more than once; ``rank`` follows the order of the pairs."""
    pairs = rows.groupBy("left", "right").count().where("count > 1").drop("count")
    ranks = fix(pairs.orderBy("left", "right").withColumn("rank", F.monotonically_increasing_id()))
    return rows.join(ranks, ["left", "right"]).drop("left", "right")


def following(lines: int, value: str) -> Column:
    """``value`` of a line and of those up to ``lines`` after it, as structs with ``at``."""
    window = Window.partitionBy("__doc").orderBy("at").rangeBetween(0, lines)
    return F.collect_list(F.struct("at", value)).over(window)


def with_run_lengths(rows: DataFrame, min_words: int) -> DataFrame:
    """Add the lengths of the runs to compare from each line on, ``short`` to ``long`` lines, and ``reach``.

    The shortest run has ``min_words`` words.  Longer ones are compared while they have too few words
    without their first line, which finds the last lines of a repeated run.  No run from here on, nor
    one that ends from here on, needs ranks by more than ``reach`` lines.
    """
    rows = rows.withColumn("near", following(min_words - 1, "words"))
    near = F.filter("near", lambda x, i: x["at"] == F.col("at") + i)  # up to the first line that occurs once
    start = F.struct(*[F.lit(0).alias(name) for name in ("total", "n", "short", "long")])

    def step(acc: Column, x: Column) -> Column:
        total, n = acc["total"] + x["words"], acc["n"] + 1
        return F.struct(total.alias("total"), n.alias("n"),
                        F.when((acc["short"] == 0) & (total >= min_words), n).otherwise(acc["short"]).alias("short"),
                        F.when(total - F.col("words") < min_words, n).otherwise(acc["long"]).alias("long"))

    rows = rows.withColumn("run", F.aggregate(near, start, step)).drop("near", "words")
    return rows.select("__doc", "at", "rank", F.col("run.short").alias("short"),
                       F.greatest("run.short", "run.long").alias("long"),
                       F.when(F.col("run.short") > 0, F.greatest("run.short", "run.long")).otherwise(F.col("run.n")).alias("reach"))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of ``n`` lines from line ``at`` of a document; equal runs have equal ``n``, ``left`` and ``right``.

    These are the shortest runs of at least ``min_words`` words, of lines that all occur more than once.
    """
    rows = ranked(suffixes(docs)).groupBy("__doc", "at").agg(F.min("rank").alias("rank"), F.min("words").alias("words"))
    rows = with_run_lengths(rows, min_words)
    runs, width = [], 1
    while True:
        def rank_after(lines: Column) -> Column:
            return F.get(F.filter("near", lambda x: x["at"] == F.col("at") + lines), F.lit(0))["rank"]

        first, last = F.greatest("short", F.lit(width)), F.least("long", F.lit(2 * width - 1))
        lengths = F.when((F.col("short") > 0) & (first <= last), F.sequence(first, last))
        rows = fix(rows.withColumn("near", following(width, "rank")).select(
            "__doc", "at", "short", "long", "reach", F.col("rank").alias("left"), rank_after(F.lit(width)).alias("right"),
            F.transform(lengths, lambda n: F.struct(n.alias("n"), rank_after(n - width).alias("right"))).alias("runs")))
        runs.append(rows.select("__doc", "at", "left", F.explode("runs").alias("run"))
                        .select("__doc", "at", "left", "run.right", "run.n").where("right IS NOT NULL"))
        width *= 2
        if width > min_words:
            return reduce(DataFrame.unionByName, runs)
        rows = ranked(rows.drop("runs").where((F.col("reach") >= width) & F.col("right").isNotNull()))


def drop_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Documents without later copies of repeated line runs, plus ``n_lines`` and ``removed_lines``.

    A run counts if it has at least ``min_words`` words; lines without words
    are passed over and always stay.  First
    means the smallest ``doc_id`` (NULL first), then the earlier line.  A NULL text
    stays NULL with no lines; a text whose lines are all deleted becomes empty.
    Rows equal in id and text count as one document and share its fate.
    """
    docs = docs.drop("n_lines", "removed_lines").withColumn(
        "__doc", F.struct(F.col("doc_id"), F.xxhash64("text").alias("hash")))
    runs = repeated_runs(docs, min_words)
    place = F.struct("__doc", "at")
    interval = ["n", "left", "right"]
    firsts = (runs.groupBy(interval).agg(F.min(place).alias("kept"), F.max(place).alias("other"))
                  .where(F.col("kept") != F.col("other")).drop("other"))
    later = runs.join(firsts, interval).where(place > F.col("kept"))
    gone = (later.select("__doc", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at"))
                 .groupBy("__doc").agg(F.collect_set("at").alias("__gone")))
    gone = gone.select(F.xxhash64("__doc").alias("__key"), F.col("__doc").alias("__which"), "__gone")
    docs = docs.withColumn("__key", F.xxhash64("__doc"))
    joined = docs.join(gone, (docs["__key"] == gone["__key"]) & docs["__doc"].eqNullSafe(gone["__which"]), "left").drop("__key")
    joined = joined.withColumn("__lines", F.split("text", "\n", -1))
    numbers = F.sequence(F.lit(0), F.size("__lines") - 1)
    with_words = F.filter(numbers, lambda i: F.regexp_like(F.get("__lines", i), F.lit(WORD)))
    joined = joined.withColumn("__with_words", F.when(F.col("__gone").isNotNull(), with_words))
    left = F.array_except(numbers, F.transform("__gone", lambda at: F.get("__with_words", at)))
    kept = F.array_join(F.transform(left, lambda i: F.get("__lines", i)), "\n")
    return joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("__lines")),
        "removed_lines": F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")),
        "text": F.when(F.col("__gone").isNull(), F.col("text")).otherwise(kept)}).drop("__doc", "__which", "__gone", "__lines", "__with_words")


def run_drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the line runs that an earlier document, or an earlier place, already has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "removed_lines", "text")
