"""Distributions and correlations as Spark aggregations.

Chart data (histograms, density curves, box plots, scatter grids) is computed
as tables; nothing is drawn.  Correlations use Spark's numerically stable
co-moment aggregates (``regr_sxx``, ``regr_syy``, ``regr_sxy``) which only
look at rows where both values are present, so every pair is pairwise
complete.  Rank correlations rank value counts, not rows, so memory follows
the number of distinct values and never the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.identifiers import running_sum
from tidemark.operators.profiling import exact_quantiles, group_quantiles, numeric_columns, q
from tidemark.session import checkpoint_root, stored


# ----------------------------------------------------------------- correlation

def correlation_columns(df: DataFrame, exclude_names: Iterable[str] = ("id", "identifier"),
                        min_distinct: int = 3) -> DataFrame:
    """Numeric columns with more than two distinct values that are not identifiers."""
    skip = {n.lower() for n in exclude_names}
    cols = [c for c in numeric_columns(df) if c.lower() not in skip]
    if not cols:
        return df.sparkSession.createDataFrame([], "columna string, distintos bigint")
    wide = df.agg(*[F.count_distinct(q(c)).alias(f"d{i}") for i, c in enumerate(cols)])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"d{i}").alias("distintos")) for i, c in enumerate(cols)])))
    return long.filter(F.col("distintos") >= min_distinct)


def correlation_column_names(df: DataFrame, exclude_names: Iterable[str] = ("id", "identifier")) -> list[str]:
    """Names of numeric non-identifier columns with more than two distinct values, in table order.

    "More than two distinct values" holds exactly when some value lies
    strictly between the column's minimum and maximum, which two plain
    aggregations decide without counting distinct values.
    """
    skip = {n.lower() for n in exclude_names}
    cols = [c for c in numeric_columns(df) if c.lower() not in skip]
    if not cols:
        return []
    b = df.agg(*[F.min(q(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
               *[F.max(q(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    live = [(i, c) for i, c in enumerate(cols) if b[f"lo{i}"] is not None and b[f"lo{i}"] < b[f"hi{i}"]]
    if not live:
        return []
    inner = df.agg(*[F.count_if((q(c).cast("double") > F.lit(b[f"lo{i}"]))
                                & (q(c).cast("double") < F.lit(b[f"hi{i}"]))).alias(f"m{i}")
                     for i, c in live]).first()
    return [c for i, c in live if inner[f"m{i}"] > 0]


def _pairs(cols: Sequence[str], diagonal: bool) -> list[tuple[int, str, str]]:
    out = []
    for i, a in enumerate(cols):
        for b in cols[i:] if diagonal else cols[i + 1:]:
            out.append((len(out), a, b))
    return out


def _explode_pairs(df: DataFrame, pairs: Sequence[tuple[int, str, str]]) -> DataFrame:
    """``(pair, x, y)`` rows for every pair where both values are present (a ``stack`` unpivot)."""
    cols = sorted({c for _, a, b in pairs for c in (a, b)})
    alias = {c: f"c{i}" for i, c in enumerate(cols)}
    casted = df.select(*[q(c).cast("double").alias(alias[c]) for c in cols])
    args = ", ".join(f"{p}, {alias[a]}, {alias[b]}" for p, a, b in pairs)
    return (casted.selectExpr(f"stack({len(pairs)}, {args}) AS (pair, x, y)")
                  .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def _pearson_from_moments(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _gram_partials(cols: Sequence[str], shifts: Sequence[float]):
    """Per-partition pairwise-complete sums, from masked matrix products in NumPy.

    For columns i, j over the rows where both are present: n, the sums of
    the shifted values of i and of j, their squares and their cross
    products.  One output row per column pair and partition.
    """
    k = len(cols)
    shift = np.asarray(shifts, dtype=float)

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float, na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype(float)
            d = np.where(m, x - shift, 0.0)
            part = (mf.T @ mf, d.T @ mf, (d * d).T @ mf, d.T @ d)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": n.ravel(), "sx": sx.ravel(),
                            "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel()})
    return run


GRAM_SCHEMA = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[int, str, str]]) -> DataFrame:
    """``(pair, var1, var2, n, r)``: pairwise-complete Pearson r for explicit column pairs.

    Each task reduces its rows to a k x k table of sums with NumPy matrix
    products (k = distinct columns in the pairs), so the shuffle carries k²
    rows per task whatever the row count; the sums are merged per pair and
    turned into r.  Values are shifted by the column means first, which keeps
    the co-moments accurate.
    """
    cols = sorted({c for _, a, b in pairs for c in (a, b)})
    idx = {c: i for i, c in enumerate(cols)}
    casted = df.select(*[q(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = casted.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(len(cols))]).first()
    shifts = [means[f"c{i}"] or 0.0 for i in range(len(cols))]
    partial = casted.mapInPandas(_gram_partials([f"c{i}" for i in range(len(cols))], shifts), GRAM_SCHEMA)
    sums = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    names = df.sparkSession.createDataFrame([(p, a, b, idx[a], idx[b]) for p, a, b in pairs],
                                            "pair int, var1 string, var2 string, i int, j int")
    n = F.col("n")
    sxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    syy = F.col("syy") - F.col("sy") * F.col("sy") / n
    sxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    j = names.join(sums, ["i", "j"], "left")
    return j.select("pair", "var1", "var2", F.coalesce(n, F.lit(0.0)).cast("bigint").alias("n"),
                    _pearson_from_moments(F.coalesce(n, F.lit(0.0)), sxx, syy, sxy).alias("r"))


def pearson_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, diagonal included.

    Each unordered pair is computed once and mirrored, so r(x, y) = r(y, x)
    exactly; a defined diagonal is exactly 1.
    """
    cols = list(cols if cols is not None else correlation_column_names(df))
    half = pearson_pairs(df, _pairs(cols, diagonal=True))
    diag = F.col("var1") == F.col("var2")
    r = F.when(diag & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r"))
    upper = half.select(F.col("var1").alias("var_x"), F.col("var2").alias("var_y"), "n", r.alias("r"))
    lower = half.filter(~diag).select(F.col("var2").alias("var_x"), F.col("var1").alias("var_y"), "n", "r")
    return upper.unionByName(lower)


def top_correlations(df: DataFrame, k: int = 15, cols: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` strongest pairs ``var1 < var2`` by |r|, undefined r dropped."""
    cols = list(cols if cols is not None else correlation_column_names(df))
    pairs = [(p, min(a, b), max(a, b)) for p, a, b in _pairs(cols, diagonal=False)]
    res = pearson_pairs(df, pairs).filter(F.col("r").isNotNull())
    order = [F.desc(F.abs("r")), F.asc("var1"), F.asc("var2")]
    top = res.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("puesto"),
                      "var1", "var2", "r")


def _average_ranks(xy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Average (mid) ranks of x and of y within each pair, from ``(pair, x, y, c)`` counts.

    Both sides are ranked in one pass: value counts of x and y are stacked
    with a side flag and the running count comes from :func:`running_sum`,
    so a pair with very many distinct values is ranked across many tasks.
    """
    sides = (xy.groupBy("pair", "x").agg(F.sum("c").alias("cv"))
               .select((F.col("pair") * 2).alias("g"), F.col("x").alias("v"), "cv")
               .unionByName(xy.groupBy("pair", "y").agg(F.sum("c").alias("cv"))
                              .select((F.col("pair") * 2 + 1).alias("g"), F.col("y").alias("v"), "cv")))
    ranked = running_sum(sides, "g", "v", "cv", "__cum").select(
        "g", "v", (F.col("__cum") - (F.col("cv") - F.lit(1)) / F.lit(2.0)).alias("r"))
    rx = ranked.filter(F.col("g") % 2 == 0).select((F.col("g") / 2).cast("int").alias("pair"),
                                                   F.col("v").alias("x"), F.col("r").alias("rank_x"))
    ry = ranked.filter(F.col("g") % 2 == 1).select(((F.col("g") - 1) / 2).cast("int").alias("pair"),
                                                   F.col("v").alias("y"), F.col("r").alias("rank_y"))
    return rx, ry


# Bytes of the rank table that every task may hold.
RANK_TABLE_BYTES = 64 << 20


def _presence_counts(k: int):
    """Per partition: for each column and value, the rows with it in which each column is present."""
    def run(batches):
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            for i in range(k):
                values, at = np.unique(x[present[:, i], i], return_inverse=True)
                n = np.stack([np.bincount(at, present[present[:, i], j], len(values)) for j in range(k)])
                yield pd.DataFrame({"col": i, "v": values} | {f"n{j}": n[j].astype(np.int64) for j in range(k)})
    return run


def _rank_moments(values: list[np.ndarray], ranks: list[np.ndarray]):
    """Per partition: sums of squares and products of centred ranks for every pair of columns.

    ``ranks[i][v, j]`` is the rank of column i's value v among the rows that have column j too.
    """
    k = len(values)

    def run(batches):
        squares, products = np.zeros((k, k)), np.zeros((k, k))
        step = max(1, (4 << 20) // (k * k))
        for pdf in batches:
            rows = pdf.to_numpy(dtype=float, na_value=np.nan)
            for x in (rows[at:at + step] for at in range(0, len(rows), step)):
                present = ~np.isnan(x)
                r = np.zeros((len(x), k, k))
                for i in range(k):
                    has = present[:, i]
                    r[has, i] = ranks[i][np.searchsorted(values[i], x[has, i])] * present[has]
                squares += (r * r).sum(0)
                products += np.einsum("nij,nji->ij", r, r)
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "sxx": squares.ravel(), "syy": squares.T.ravel(), "sxy": products.ravel()})
    return run


def spearman_pairs(df: DataFrame, pairs: Sequence[tuple[int, str, str]]) -> DataFrame:
    """``(pair, var1, var2, n, rho)``: Pearson r of average ranks, taken among the rows where both values are present.

    A value's ranks depend on the other column only through which rows have it.  So one
    pass counts, for each column and value, the rows in which each other column is present; running
    sums of these counts are the ranks for all pairs.  A second pass looks them up and sums
    their products with matrix operations, without a row per pair.  Where columns have so many different
    values that the rank table passes ``RANK_TABLE_BYTES``, ranks are joined pair by pair instead.
    """
    cols = sorted({c for _, a, b in pairs for c in (a, b)})
    k, spark = len(cols), df.sparkSession
    if not k:
        return spark.createDataFrame([], "pair int, var1 string, var2 string, n long, rho double")
    rows = df.select(*[q(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    schema = "col int, v double, " + ", ".join(f"n{j} long" for j in range(k))
    counts = stored(rows.mapInPandas(_presence_counts(k), schema).groupBy("col", "v").agg(*[F.sum(f"n{j}").alias(f"n{j}") for j in range(k)]))
    if counts.count() * k * 8 > RANK_TABLE_BYTES:
        return _spearman_by_pair(df, pairs)
    table = counts.toPandas().sort_values(["col", "v"])
    values, ranks, n = [], [], np.zeros((k, k), np.int64)
    for i in range(k):
        own = table[table.col == i]
        c = own[[f"n{j}" for j in range(k)]].to_numpy(dtype=float)
        n[i] = c.sum(0)
        values.append(own.v.to_numpy())
        ranks.append(c.cumsum(0) - (c - 1) / 2 - (n[i] + 1) / 2)
    sums = rows.mapInPandas(_rank_moments(values, ranks), "i int, j int, sxx double, syy double, sxy double")
    sums = sums.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("sxx", "syy", "sxy")])
    at = {c: i for i, c in enumerate(cols)}
    names = spark.createDataFrame([(p, a, b, at[a], at[b], int(n[at[a], at[b]])) for p, a, b in pairs],
                                  "pair int, var1 string, var2 string, i int, j int, n long")
    return (names.join(sums, ["i", "j"], "left")
                 .select("pair", "var1", "var2", "n", _pearson_from_moments(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("rho")))


def _spearman_by_pair(df: DataFrame, pairs: Sequence[tuple[int, str, str]]) -> DataFrame:
    """:func:`spearman_pairs` for columns with very many different values.

    Rows are first reduced to ``(pair, x, y, count)``; ranks come from running sums of
    value counts; co-moments are weighted by the counts and centred on the
    known mean rank (n + 1) / 2, so large n keeps full precision.
    """
    long = _explode_pairs(df, pairs)
    # The (pair, x, y) counts feed the rank sizing, both rank passes and the
    # final sums: store them once in the shared checkpoint folder.
    checkpoint_root(df.sparkSession)
    xy = long.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    rx, ry = _average_ranks(xy)
    n = xy.groupBy("pair").agg(F.sum("c").alias("n"))
    joined = xy.join(rx, ["pair", "x"]).join(ry, ["pair", "y"]).join(n, "pair")
    mean = (F.col("n") + F.lit(1)) / F.lit(2.0)
    dx = F.col("rank_x") - mean
    dy = F.col("rank_y") - mean
    agg = joined.groupBy("pair").agg(
        F.first("n").alias("n"), F.sum(F.col("c") * dx * dx).alias("sxx"),
        F.sum(F.col("c") * dy * dy).alias("syy"), F.sum(F.col("c") * dx * dy).alias("sxy"))
    names = df.sparkSession.createDataFrame(list(pairs), "pair int, var1 string, var2 string")
    return (names.join(agg, "pair", "left")
                 .select("pair", "var1", "var2", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                         _pearson_from_moments(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("rho")))


def spearman_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Spearman rho for every unordered pair ``var1 < var2`` (byte order)."""
    cols = list(cols if cols is not None else correlation_column_names(df))
    pairs = [(p, min(a, b), max(a, b)) for p, a, b in _pairs(cols, diagonal=False)]
    return spearman_pairs(df, pairs).select("var1", "var2", "n", "rho")


# -------------------------------------------------------------- t-test p-value

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            return h
    raise ArithmeticError(f"incomplete beta function did not converge for a={a}, b={b}, x={x}")


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_test_p_value(r: float | None, n: int | None) -> float | None:
    """Two-sided p of Student's t with n - 2 degrees of freedom for a correlation r.

    p = I_{1 - r^2}((n - 2) / 2, 1 / 2); 0 when |r| = 1; NULL when r is
    undefined or n < 3.  From 10,000 degrees of freedom the beta function loses
    digits; there t is turned into the normal deviate of equal probability by
    its asymptotic series, whose error is below 1e-8 of p.
    """
    if r is None or n is None or n < 3 or (isinstance(r, float) and math.isnan(r)):
        return None
    if abs(r) >= 1.0:
        return 0.0
    df_ = n - 2.0
    if df_ >= 10_000:
        u = math.sqrt(-(df_ - 0.5) * math.log1p(-r * r))
        return math.erfc(u * (1 + (u * u + 3) / (48 * (df_ - 0.5) ** 2)) / math.sqrt(2))
    return regularized_beta(1.0 - r * r, df_ / 2.0, 0.5)


def _t_test_p_batch(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [t_test_p_value(None if pd.isna(a) else float(a), None if pd.isna(b) else int(b))
           for a, b in zip(r, n)]
    return pd.Series(out, dtype="float64")


def t_test_p(r: Column, n: Column) -> Column:
    """Two-sided t-test p-value of a correlation column, as an Arrow-batched pandas UDF.

    It runs on result rows only (one per column pair), never on table rows.
    """
    return F.pandas_udf(_t_test_p_batch, "double")(r, n)


def correlation_tests(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """n, Pearson r, Spearman rho and two-sided p-values for each ``(x, y)`` pair."""
    numbered = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    pr = pearson_pairs(df, numbered).select("pair", "var1", "var2", "n", "r")
    sp = spearman_pairs(df, numbered).select("pair", "rho")
    return (pr.join(sp, "pair")
              .select(F.col("var1").alias("x"), F.col("var2").alias("y"), "n",
                      F.col("r").alias("pearson_r"), t_test_p(F.col("r"), F.col("n")).alias("pearson_p"),
                      F.col("rho").alias("spearman_rho"),
                      t_test_p(F.col("rho"), F.col("n")).alias("spearman_p")))


# ---------------------------------------------------------------- distributions

def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins over [lo, hi], left-closed, the maximum in the last bin."""
    raw = F.floor((x - lo) / (hi - lo) * F.lit(float(bins))) + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def auto_bins(n: int, lo: float, hi: float, iqr: float) -> int:
    """Bin count of the 'auto' rule: the narrower of the Sturges and Freedman-Diaconis widths."""
    if n == 0 or hi == lo:
        return 1
    sturges = (hi - lo) / (math.log2(n) + 1.0)
    fd = 2.0 * iqr * n ** (-1.0 / 3.0)
    width = min(sturges, fd) if fd > 0 else sturges
    return max(1, int(math.ceil((hi - lo) / width)))


def histogram(df: DataFrame, col: str, bins: int | str = 30, by: str | None = None) -> DataFrame:
    """Equal-width counts over [min, max] shared by all groups, empty bins included.

    ``bins`` is a count or ``"auto"`` (see :func:`auto_bins`).
    """
    x = q(col).cast("double")
    vals = df.select(*( [q(by).alias("grp")] if by else [F.lit(None).cast("string").alias("grp")]),
                     x.alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if bins == "auto":
        qs = [v or 0.0 for v in exact_quantiles(vals, ["x"], [0.25, 0.75])["x"]]
        bins = auto_bins(bounds["n"], lo if lo is not None else 0.0, hi if hi is not None else 0.0,
                         qs[1] - qs[0])
    schema_by = by or "grp"
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], f"{schema_by} string, bin int, lower double, upper double, n bigint")
    counts = (vals.select("grp", _bin_index(F.col("x"), F.lit(lo), F.lit(hi), bins).alias("bin"))
                  .groupBy("grp", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = (vals.select("grp").distinct()
                .select("grp", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    width = (hi - lo) / bins
    out = (grid.join(counts, grid.grp.eqNullSafe(counts.grp) & (grid.bin == counts.bin), "left")
               .select(grid.grp.alias(schema_by), grid.bin.cast("int").alias("bin"),
                       (F.lit(lo) + (grid.bin - 1) * F.lit(width)).alias("lower"),
                       F.when(grid.bin == bins, F.lit(hi)).otherwise(F.lit(lo) + grid.bin * F.lit(width))
                       .alias("upper"),
                       F.coalesce(counts.n, F.lit(0)).cast("bigint").alias("n")))
    return out if by else out.drop(schema_by)


# Bins per bandwidth, and powers kept per bin, for the density: an error below 1e-9 of the kernel's height.
DENSITY_BINS = 8
DENSITY_POWERS = 6


def kde_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid over [min, max], Scott's bandwidth.

    Values fall into bins an eighth of the bandwidth wide.  A bin keeps its values'
    distances from its centre as sums of powers, from which the
    kernel's Hermite series gives their part of every grid point.  So each row is read once and only
    bins, some thousand at any table size, meet the grid.
    """
    x = q(col).cast("double")
    vals = df.select(x.alias("v")).filter(F.col("v").isNotNull())
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                 F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    if not n or sd is None or sd == 0:
        return df.sparkSession.createDataFrame([], "punto int, x double, densidad double")
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    place = (F.col("v") - F.lit(lo)) / F.lit(h)
    bins = vals.select(place.alias("at"), F.floor(place * DENSITY_BINS).alias("bin"))
    apart = F.col("at") - (F.col("bin") + 0.5) / DENSITY_BINS
    powers = [F.sum(F.pow(apart, F.lit(m)) / math.factorial(m)).alias(f"p{m}") for m in range(DENSITY_POWERS)]
    grid_x = F.lit(lo) + (F.col("punto") - F.lit(1)) * F.lit(step)
    away = (grid_x - F.lit(lo)) / F.lit(h) - (F.col("bin") + 0.5) / DENSITY_BINS
    near = (bins.groupBy("bin").agg(*powers).withColumn("punto", F.explode(F.sequence(F.lit(1), F.lit(points))))
                .withColumn("u", away))
    hermite = [F.lit(1.0), F.col("u")]
    for m in range(1, DENSITY_POWERS - 1):
        hermite.append(F.col("u") * hermite[m] - m * hermite[m - 1])
    series = sum((F.col(f"p{m}") * he for m, he in enumerate(hermite)), F.lit(0.0))
    norm = n * h * math.sqrt(2 * math.pi)
    return (near.groupBy("punto").agg((F.sum(F.exp(-F.col("u") * F.col("u") / 2) * series) / F.lit(norm)).alias("densidad"))
                .select(F.col("punto").cast("int"), F.when(F.col("punto") == points, F.lit(hi)).otherwise(grid_x).alias("x"), "densidad"))


def box_stats(df: DataFrame, col: str, by: str | Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the outermost values inside 1.5 IQR, and outlier counts per group.

    ``by`` is one grouping column or several; NULL group values form their
    own groups.  Rows are reduced to value counts per group first, so a group
    that holds most rows is no larger than its distinct values.
    """
    keys = [by] if isinstance(by, str) else list(by)
    group = F.struct(*[q(k).alias(f"k{i}") for i, k in enumerate(keys)])
    counts = (df.select(group.alias("g"), q(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
                .groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")))
    qs = group_quantiles(counts, "g", "v", "c", [0.25, 0.5, 0.75]).select(
        "g", F.col("total").alias("n"), *[F.col("qs")[i].alias(name) for i, name in enumerate(("q1", "mediana", "q3"))])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("v") >= F.col("q1") - reach) & (F.col("v") <= F.col("q3") + reach)
    out = counts.join(qs, "g").groupBy("g", "n", "q1", "mediana", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("bigote_inf"), F.max(F.when(inside, F.col("v"))).alias("bigote_sup"),
        F.sum(F.when(inside, F.lit(0)).otherwise(F.col("c"))).cast("bigint").alias("atipicos"))
    return out.select(*[F.col(f"g.k{i}").alias(k) for i, k in enumerate(keys)], "n", "q1", "mediana", "q3",
                      "bigote_inf", "bigote_sup", "atipicos")


def scatter_density(df: DataFrame, x: str, y: str, by: str, bins: int = 20) -> DataFrame:
    """Point counts per cell of an equal-width x-by-y grid, per group (non-empty cells)."""
    vals = (df.select(q(by).alias("grp"), q(x).cast("double").alias("x"), q(y).cast("double").alias("y"))
              .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    b = vals.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if b[0] is None:
        return df.sparkSession.createDataFrame([], f"{by} string, bx int, by int, n bigint")
    return (vals.select(F.col("grp").alias(by),
                        _bin_index(F.col("x"), F.lit(b[0]), F.lit(b[1]), bins).alias("bx"),
                        _bin_index(F.col("y"), F.lit(b[2]), F.lit(b[3]), bins).alias("by"))
                .groupBy(by, "bx", "by").agg(F.count(F.lit(1)).alias("n")))


# ------------------------------------------------------------------- quantiles

def approx_quantiles(df: DataFrame, cols: Sequence[str] | None = None,
                     probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10000, exclude: Iterable[str] = ("id",)) -> DataFrame:
    """One-pass approximate percentiles (Greenwald-Khanna sketches) of numeric columns.

    Rank error is at most n / ``accuracy``; every result is an actual value.
    """
    cols = list(cols or numeric_columns(df, exclude))
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.percentile_approx(x, list(probs), accuracy).alias(f"v{i}"), F.count(x).alias(f"n{i}")]
    wide = df.agg(*aggs)
    items = []
    for i, c in enumerate(cols):
        for j, p in enumerate(probs):
            items.append(F.struct(F.lit(c).alias("columna"), F.lit(float(p)).alias("p"),
                                  F.col(f"v{i}")[j].alias("valor"), F.col(f"n{i}").alias("n")))
    return wide.select(F.inline(F.array(*items)))


def approx_column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                            accuracy: int = 10000) -> dict[str, list]:
    """Approximate counterpart of :func:`exact_quantiles` for very large inputs."""
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(q(c).cast("double"), list(probs), accuracy).alias(f"c{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (row[f"c{i}"] or [None] * len(probs)) for i, c in enumerate(cols)}
