"""Feature derivation: scalings, hinges, ratios, bins, codes and indicators.

Scalings read their statistics from one aggregation and apply them as
literals in a projection, so the statistics pass never joins back to the
data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.identifiers import with_row_index
from tidemark.operators.profiling import q
from tidemark.session import stored


def _moments(df: DataFrame, cols: Sequence[str], sample: bool) -> dict[str, tuple]:
    dev = F.stddev_samp if sample else F.stddev_pop
    row = df.agg(*[F.avg(q(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[dev(q(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def zscore(df: DataFrame, cols: Sequence[str], ddof: int = 0, suffix: str | None = "_z",
           keep_constant: bool = True) -> DataFrame:
    """(x - mean) / deviation (population by default).

    A constant (or empty) column is returned unchanged when ``keep_constant``.
    With ``suffix`` the result is added as ``<col><suffix>``; otherwise it
    replaces the column.
    """
    stats = _moments(df, cols, sample=ddof == 1)
    out = df
    for c in cols:
        mean, sd = stats[c]
        x = q(c).cast("double")
        if mean is None or sd is None or sd == 0 or sd != sd:
            z = x if keep_constant else F.lit(None).cast("double")
        else:
            z = (x - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f"{c}{suffix}" if suffix else c, z)
    return out


def standardize_with_stats(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """In-place z-score with the sample deviation; also returns the statistics frame."""
    stats = _moments(df, cols, sample=True)
    out = zscore(df, cols, ddof=1, suffix=None)
    frame = df.sparkSession.createDataFrame([(c, m, s) for c, (m, s) in stats.items()],
                                            "columna string, media double, desv double")
    return out, frame


def log1p_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds ``<col>_log1p`` = ln(1 + x)."""
    for c in cols:
        df = df.withColumn(f"{c}_log1p", F.log1p(q(c).cast("double")))
    return df


def hinge(x: Column, low: float | None = None, high: float | None = None) -> Column:
    """max(low - x, 0) (deficit) or max(x - high, 0) (excess); NULL stays NULL."""
    x = x.cast("double")
    v = (F.lit(float(low)) - x) if low is not None else (x - F.lit(float(high)))
    return F.when(x.isNotNull(), F.greatest(v, F.lit(0.0)))


def combine_features(df: DataFrame, products: dict[str, tuple[str, str]] | None = None,
                     ratios: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Products ``a * b`` and ratios ``a / b`` (NULL on a zero divisor)."""
    for name, (a, b) in (products or {}).items():
        df = df.withColumn(name, q(a).cast("double") * q(b).cast("double"))
    for name, (a, b) in (ratios or {}).items():
        df = df.withColumn(name, F.try_divide(q(a).cast("double"), q(b).cast("double")))
    return df


def bin_by_edges(x: Column, edges: Sequence[float], labels: Sequence[str], right: bool = True) -> Column:
    """Label of the bin holding ``x``; edges may be infinite; outside is NULL.

    Right-closed bins are (e[i], e[i+1]]; left-closed ones [e[i], e[i+1]).
    """
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        if right:
            cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        else:
            cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_equal_width(df: DataFrame, col: str, n: int, labels: Sequence[str], out: str) -> DataFrame:
    """n right-closed equal-width bins over [min, max], the minimum in the first bin."""
    row = df.agg(F.min(q(col).cast("double")), F.max(q(col).cast("double"))).first()
    lo, hi = row[0], row[1]
    x = q(col).cast("double")
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    if hi == lo:
        return df.withColumn(out, F.when(x.isNotNull(), F.lit(labels[0])))
    step = (hi - lo) / n
    edges = [lo + i * step for i in range(n)] + [hi]
    expr = None
    for i, label in enumerate(labels):
        cond = (x <= F.lit(edges[i + 1])) if i < n - 1 else x.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, F.when(x.isNotNull(), expr))


def ordinal_encode(df: DataFrame, col: str, out: str, order: Sequence[str] | None = None) -> DataFrame:
    """Codes 1..k: the given order, else the distinct values alphabetically; NULL stays NULL.

    Without an order the distinct values are numbered and joined back: by
    broadcast up to 10,000 values, so that rows stay where they are, else by shuffle.
    """
    if order is not None:
        mapping = F.create_map(*[x for i, v in enumerate(order) for x in (F.lit(v), F.lit(i + 1))])
        return df.withColumn(out, F.try_element_at(mapping, q(col)).cast("int"))
    levels = stored(df.select(q(col).alias("__v")).filter(F.col("__v").isNotNull()).distinct())
    if levels.count() <= 10_000:
        levels = F.broadcast(levels.withColumn(out, F.row_number().over(Window.orderBy("__v"))))
    else:
        levels = with_row_index(levels, ["__v"], out).withColumn(out, F.col(out).cast("int"))
    return df.join(levels, q(col) == F.col("__v"), "left").drop("__v")


def one_hot(df: DataFrame, col: str, levels: Sequence[str], prefix: str | None = None) -> DataFrame:
    """A boolean ``<col>_<level>`` per level (lower-cased name); NULL is false everywhere."""
    prefix = prefix or col
    for level in levels:
        df = df.withColumn(f"{prefix}_{str(level).lower()}", F.coalesce(q(col) == F.lit(level), F.lit(False)))
    return df


def indicator(c: Column, value: str) -> Column:
    """Case-insensitive 0/1 flag."""
    return F.coalesce((F.lower(c) == F.lit(value.lower())).cast("int"), F.lit(0))
