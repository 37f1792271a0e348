"""Column profiles of a table: shape, missingness, cardinality, summaries.

Every profile computes all columns in one aggregation (or one grouped value
count) rather than one job per column, and only the resulting per-column
rows are ever small enough to bring to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.identifiers import running_sum
from tidemark.session import stored

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                 T.ByteType, T.DecimalType)


def q(name: str) -> Column:
    """A column by name, quoted so dots and odd characters are literal."""
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def split_by_type(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numeric and non-numeric projections of ``df``."""
    num = numeric_columns(df)
    other = [c for c in df.columns if c not in num]
    return df.select(*[q(c) for c in num]), df.select(*[q(c) for c in other])


def _long_rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows, columns, numeric columns, other columns and NULL cells."""
    num = numeric_columns(df)
    nulls = [F.count_if(q(c).isNull()) for c in df.columns]
    total_nulls = nulls[0] if nulls else F.lit(0)
    for n in nulls[1:]:
        total_nulls = total_nulls + n
    return df.agg(
        F.count(F.lit(1)).alias("filas"),
        F.lit(len(df.columns)).cast("int").alias("columnas"),
        F.lit(len(num)).cast("int").alias("numericas"),
        F.lit(len(df.columns) - len(num)).cast("int").alias("otras"),
        total_nulls.cast("bigint").alias("celdas_nulas"))


def _unpivot_one_row(wide: DataFrame, columns: Sequence[str], fields: Sequence[str],
                     name_col: str = "columna") -> DataFrame:
    """Turn a one-row frame with ``<field>__<i>`` cells into one row per column."""
    items = [F.struct(F.lit(c).alias(name_col),
                      *[F.col(f"{f}__{i}").alias(f) for f in fields])
             for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*items)))


def null_counts(df: DataFrame) -> DataFrame:
    """``(columna, nulos, total)`` for every column, from one aggregation."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__total"),
                  *[F.count_if(q(c).isNull()).alias(f"nulos__{i}") for i, c in enumerate(cols)])
    wide = wide.select("*", *[F.col("__total").alias(f"total__{i}") for i in range(len(cols))])
    return _unpivot_one_row(wide, cols, ["nulos", "total"])


def missingness(df: DataFrame) -> DataFrame:
    """NULL count, row count and NULL rate per column, worst first."""
    return (null_counts(df)
            .withColumn("tasa", F.try_divide(F.col("nulos").cast("double"), F.col("total").cast("double")))
            .orderBy(F.desc("tasa"), "columna"))


def data_dictionary(df: DataFrame, descriptions: dict[str, str] | None = None,
                    default: str = "Sin descripción") -> DataFrame:
    """Name, Spark type, percent missing (2 places, half to even) and a description."""
    descriptions = descriptions or {}
    spark = df.sparkSession
    types = _long_rows(spark, [(f.name, f.dataType.simpleString(), descriptions.get(f.name, default))
                               for f in df.schema.fields],
                       "columna string, tipo string, descripcion string")
    pct = null_counts(df).select(
        "columna", F.bround(F.try_divide(F.col("nulos") * F.lit(100.0), F.col("total").cast("double")), 2)
        .alias("pct_nulos"))
    return types.join(pct, "columna").select("columna", "tipo", "pct_nulos", "descripcion")


def _distinct_and_nulls(df: DataFrame, cols: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """``(columna, distintos, tiene_nulos)`` from one grouped value count of all columns.

    Values are compared as text; doubles are normalised first so -0.0 and
    0.0 count once, as a numeric distinct count would.
    """
    types = dict(df.dtypes)
    norm = df.select(*[(q(c) + F.lit(0.0)).alias(c) if types[c] in ("double", "float") else q(c)
                       for c in cols])
    vc = value_counts(norm, cols, keep_nulls=True, counts=counts)
    per = vc.groupBy("columna").agg(F.count_if(F.col("valor").isNotNull()).alias("distintos"),
                                    F.max(F.col("valor").isNull()).alias("tiene_nulos"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "columna string, pos int")
    return (names.join(per, "columna", "left").orderBy("pos")
                 .select("columna", F.coalesce("distintos", F.lit(0)).cast("bigint").alias("distintos"),
                         F.coalesce("tiene_nulos", F.lit(False)).alias("tiene_nulos")))


def cardinality(df: DataFrame, cols: Sequence[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    cols = list(cols or df.columns)
    return _distinct_and_nulls(df, cols, counts).select("columna", "distintos")


def constant_columns(df: DataFrame, protect: Iterable[str] = ()) -> DataFrame:
    """Columns holding at most one value, with NULL counted as a value or not; those in ``protect`` are left out."""
    base = _distinct_and_nulls(df, [c for c in df.columns if c not in set(protect)])
    has_null = F.coalesce(F.col("tiene_nulos"), F.lit(False))
    return base.select(
        "columna", "distintos", has_null.alias("tiene_nulos"),
        (F.col("distintos") <= 1).alias("constante_sin_nulo"),
        ((F.col("distintos") + F.when(has_null, 1).otherwise(0)) <= 1).alias("constante_con_nulo"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None,
                     exclude: Iterable[str] = ("id",), counts: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles, max, % missing, IQR, range."""
    cols = list(cols or numeric_columns(df, exclude))
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75], counts)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.count(x).alias(f"n__{i}"), F.avg(x).alias(f"media__{i}"),
                 F.stddev_samp(x).alias(f"desv__{i}"), F.min(x).alias(f"minimo__{i}"),
                 F.max(x).alias(f"maximo__{i}")]
    wide = df.agg(*aggs)
    extra = []
    for i, c in enumerate(cols):
        extra += [*[F.lit(v).cast("double").alias(f"{name}__{i}") for name, v in zip(("q1", "mediana", "q3"), qs[c])],
                  (F.lit(100.0) * (F.col("__rows") - F.col(f"n__{i}")) / F.col("__rows")).alias(f"pct_nulos__{i}")]
    wide = wide.select("*", *extra)
    fields = ["n", "media", "desv", "minimo", "q1", "mediana", "q3", "maximo", "pct_nulos"]
    long = _unpivot_one_row(wide, cols, fields)
    return long.select("columna", "n", "media", "desv", "minimo", "q1", "mediana", "q3", "maximo",
                       "pct_nulos", (F.col("q3") - F.col("q1")).alias("iqr"),
                       (F.col("maximo") - F.col("minimo")).alias("rango"))


def unpivot(df: DataFrame, cols: Sequence[str], as_type: str, name_col: str = "columna",
            value_col: str = "valor") -> DataFrame:
    """``(column name, value)`` rows for the given columns, with a ``stack`` generator."""
    alias = {c: f"c{i}" for i, c in enumerate(cols)}
    casted = df.select(*[q(c).cast(as_type).alias(alias[c]) for c in cols])
    args = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', {alias[c]}" for c in cols)
    return casted.selectExpr(f"stack({len(cols)}, {args}) AS ({name_col}, {value_col})")


def count_all_values(df: DataFrame) -> DataFrame:
    """Value counts of all columns, stored once, for the ``counts`` of several profiles of one table.

    Values are text; -0.0 counts as 0.0.
    """
    norm = df.select(*[(q(c) + F.lit(0.0)).alias(c) if t in ("double", "float") else q(c) for c, t in df.dtypes])
    return stored(value_counts(norm, df.columns))


def value_counts(df: DataFrame, cols: Sequence[str], as_type: str = "string",
                 keep_nulls: bool = True, counts: DataFrame | None = None) -> DataFrame:
    """``(columna, valor, n)`` for every value of every column, from one grouped count.

    The table is unpivoted to ``(column, value)`` pairs and counted with a
    map-side combine, so only distinct values per partition are shuffled.
    ``counts`` (see :func:`count_all_values`) saves reading the table.
    """
    if counts is not None:
        counts = counts.where(F.col("columna").isin(list(cols))).withColumn("valor", F.col("valor").cast(as_type))
        return counts if keep_nulls else counts.where("valor is not null")
    long = unpivot(df, cols, as_type)
    if not keep_nulls:
        long = long.filter(F.col("valor").isNotNull())
    return long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n"))


def group_quantiles(counts: DataFrame, group: str, value: str, n: str, probs: Sequence[float]) -> DataFrame:
    """``(group, total, qs)``: exact, linearly interpolated quantiles per group from value counts.

    Running counts over range partitions give the ranks each value holds, so
    a group with very many distinct values is ranked across many tasks.
    """
    ranked = running_sum(counts, group, value, n, "__cum")
    totals = ranked.groupBy(group).agg(F.max("__cum").alias("total"))
    places = [(F.col("total") - 1) * F.lit(float(p)) for p in probs]

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__cum") > rank) & (F.col("__cum") - F.col(n) <= rank), F.col(value)))

    found = ranked.join(totals, group).groupBy(group, "total").agg(
        *[at(F.floor(x)).alias(f"__lo{i}") for i, x in enumerate(places)],
        *[at(F.ceil(x)).alias(f"__hi{i}") for i, x in enumerate(places)])
    between = [F.when(F.col(f"__lo{i}") == F.col(f"__hi{i}"), F.col(f"__lo{i}")).otherwise(
        (F.ceil(x) - x) * F.col(f"__lo{i}") + (x - F.floor(x)) * F.col(f"__hi{i}")) for i, x in enumerate(places)]
    return found.select(group, "total", F.array(*between).alias("qs"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    counts: DataFrame | None = None) -> dict[str, list]:
    """Exact, linearly interpolated quantiles per column; None for a column without values."""
    if not cols:
        return {}
    counts = value_counts(df, cols, as_type="double", keep_nulls=False, counts=counts)
    found = {r["columna"]: r["qs"] for r in group_quantiles(counts, "columna", "valor", "n", probs).collect()}
    return {c: found.get(c, [None] * len(probs)) for c in cols}


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per text column: non-NULL count, distinct count, mode (ties to the smallest) and its count."""
    cols = list(cols or string_columns(df))
    vc = value_counts(df, cols, keep_nulls=False, counts=counts)
    stats = vc.groupBy("columna").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distintos"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("valor").alias("v"))).alias("best"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "columna string")
    return (names.join(stats, "columna", "left")
                 .select("columna",
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                         F.coalesce("distintos", F.lit(0)).cast("bigint").alias("distintos"),
                         F.col("best.v").alias("moda"),
                         F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("frecuencia")))


def top_values(df: DataFrame, cols: Sequence[str] | None = None, k: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` commonest values of each text column, NULL counted as a value."""
    cols = list(cols or string_columns(df))
    vc = value_counts(df, cols, keep_nulls=True, counts=counts)
    w = Window.partitionBy("columna").orderBy(F.desc("n"), F.asc_nulls_first("valor"))
    ranked = vc.withColumn("puesto", F.row_number().over(w)).filter(F.col("puesto") <= k)
    card = vc.filter(F.col("valor").isNotNull()).groupBy("columna").agg(
        F.count(F.lit(1)).alias("cardinalidad"))
    return (ranked.join(card, "columna", "left")
                  .select("columna", F.col("puesto").cast("int").alias("puesto"), "valor", "n",
                          F.coalesce("cardinalidad", F.lit(0)).cast("bigint").alias("cardinalidad")))


def central_tendency(df: DataFrame, cols: Sequence[str] | None = None,
                     exclude: Iterable[str] = ("id",)) -> DataFrame:
    """Mean, exact median, min, max and mode (ties to the smallest) per numeric column."""
    cols = list(cols or numeric_columns(df, exclude))
    medians = exact_quantiles(df, cols, [0.5])
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.avg(x).alias(f"media__{i}"), F.lit(medians[c][0]).cast("double").alias(f"mediana__{i}"),
                 F.min(x).alias(f"minimo__{i}"), F.max(x).alias(f"maximo__{i}")]
    wide = df.agg(*aggs)
    long = _unpivot_one_row(wide, cols, ["media", "mediana", "minimo", "maximo"])
    vc = value_counts(df, cols, as_type="double", keep_nulls=False)
    modes = vc.groupBy("columna").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("valor").alias("v"))).alias("best"))
    return (long.join(modes, "columna", "left")
                .select("columna", "media", "mediana", "minimo", "maximo", F.col("best.v").alias("moda")))


def tukey_outlier_counts(df: DataFrame, cols: Sequence[str] | None = None,
                         exclude: Iterable[str] = ("id",), factor: float = 1.5) -> DataFrame:
    """Values strictly outside the Tukey fences per numeric column (zero IQR not skipped)."""
    cols = list(cols or numeric_columns(df, exclude))
    qs = exact_quantiles(df, cols, [0.25, 0.75])
    counts = []
    for i, c in enumerate(cols):
        q1, q3 = qs[c]
        if q1 is None:
            counts.append(F.lit(0).cast("bigint").alias(f"atipicos__{i}"))
            continue
        iqr = q3 - q1
        lo, hi = q1 - factor * iqr, q3 + factor * iqr
        x = q(c).cast("double")
        counts.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"atipicos__{i}"))
    wide = df.agg(*counts)
    wide = wide.select("*", *[F.lit(qs[c][0]).cast("double").alias(f"q1__{i}") for i, c in enumerate(cols)],
                       *[F.lit(qs[c][1]).cast("double").alias(f"q3__{i}") for i, c in enumerate(cols)])
    return _unpivot_one_row(wide, cols, ["q1", "q3", "atipicos"])


def cleaning_audit(stages: Sequence[tuple[int, str, DataFrame]], null_cols: dict[str, str]) -> DataFrame:
    """Row count and NULL counts after each stage, one row per stage.

    ``null_cols`` maps an output name to the column whose NULLs it counts.
    """
    parts = []
    for number, name, frame in stages:
        parts.append(frame.agg(
            F.lit(number).cast("int").alias("etapa"), F.lit(name).alias("nombre"),
            F.count(F.lit(1)).alias("filas"),
            *[F.count_if(q(c).isNull()).alias(out) for out, c in null_cols.items()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
