"""Cleaning operators: names, null tokens, typing, deduplication, outliers.

Decisions that need statistics (which type a column gets, which columns are
too sparse, medians, quantile bounds) are taken from one aggregation over
all columns, whose single small row is read on the driver; the decision is
then applied as one projection.  No step loops over columns with one job
each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.profiling import exact_quantiles, numeric_columns, q, string_columns

# Missing-value tokens a CSV reader treats as NULL by default (compared exactly).
READER_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
# Missing-value words of the schema-agnostic cleaner (compared exactly).
CLEANER_NULL_TOKENS = ("n/a", "na", "nan", "null", "none", "missing", "desconocido")

# Boolean tokens: lower-cased values read as true / false.
TRUE_TOKENS = ("yes", "y", "true", "si", "sí", "1")
FALSE_TOKENS = ("no", "n", "false", "0")
# The survey cohorts only know these, after stripping white space.
COHORT_TRUE_TOKENS = ("yes", "y")
COHORT_FALSE_TOKENS = ("no", "n")

# Category synonyms applied after stripping and lower-casing.
CATEGORY_SYNONYMS = {"m": "male", "masculino": "male", "f": "female", "femenino": "female"}

# Optionally signed decimal number with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Any Unicode white space at either end of a value.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Date formats tried in order, and the accepted range of parsed dates.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M/d/yyyy")
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
DATE_MIN, DATE_MAX = "1900-01-01", "2100-12-31"


# ------------------------------------------------------------------ names

def standardize_name(name: str) -> str:
    """Clean lower-case header: symbols to words, punctuation to spaces, ``_`` joins words."""
    name = name.strip().replace("\n", " ")
    name = name.replace("%", "pct").replace("#", "num")
    for ch in "/\\(),;:.-":
        name = name.replace(ch, " ")
    return "_".join(name.split()).lower()


def sql_safe_name(name: str) -> str:
    """Lower case; each run of non letters/digits becomes ``_``; ends stripped; ``col`` if empty."""
    s = re.sub(r"[\W_]+", "_", name.lower()).strip("_")
    return s or "col"


def _check_unique(old: Sequence[str], new: Sequence[str]) -> None:
    seen: dict[str, str] = {}
    for o, n in zip(old, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {o!r} both become {n!r}")
        seen[n] = o


def name_mapping(df: DataFrame, rule) -> DataFrame:
    """``(posicion, original, <new>)`` rows describing a renaming rule."""
    new = [rule(c) for c in df.columns]
    _check_unique(df.columns, new)
    return df.sparkSession.createDataFrame(
        [(i + 1, o, n) for i, (o, n) in enumerate(zip(df.columns, new))],
        "posicion int, original string, nuevo string")


def standardize_names(df: DataFrame) -> DataFrame:
    new = [standardize_name(c) for c in df.columns]
    _check_unique(df.columns, new)
    return df.toDF(*new)


def sql_safe_names(df: DataFrame) -> DataFrame:
    new = [sql_safe_name(c) for c in df.columns]
    _check_unique(df.columns, new)
    return df.toDF(*new)


def select_rename(df: DataFrame, mapping: dict[str, Sequence[str] | str],
                  required: Iterable[str] | None = None) -> DataFrame:
    """Project and rename; each output takes the first present of its candidate names.

    Every missing required output is reported in one error.
    """
    present = set(df.columns)
    required = set(mapping if required is None else required)
    cols, missing = [], []
    for out, cands in mapping.items():
        cands = [cands] if isinstance(cands, str) else list(cands)
        hit = next((c for c in cands if c in present), None)
        if hit is None:
            if out in required:
                missing.append(f"{out} (tried {', '.join(cands)})")
            continue
        cols.append(q(hit).alias(out))
    if missing:
        raise ValueError("missing required columns: " + "; ".join(missing))
    return df.select(*cols)


# ------------------------------------------------------------- null tokens

def normalize_nulls(df: DataFrame, tokens: Sequence[str] = CLEANER_NULL_TOKENS,
                    cols: Sequence[str] | None = None, strip: bool = False) -> DataFrame:
    """Exact tokens become NULL in text columns (optionally compared after stripping)."""
    cols = set(cols or string_columns(df))
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if f.name in cols:
            probe = F.regexp_replace(c, EDGE_SPACE_PATTERN, "") if strip else c
            out.append(F.when(~probe.isin(list(tokens)), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


# ----------------------------------------------------------------- numbers

def numeric_text(c: Column, decimal_comma: bool = False) -> Column:
    """Text to double: trimmed, optionally commas to points; anything not a number is NULL.

    One anchored pattern (white space, then a number whose decimal mark is a
    point, or a point or comma when ``decimal_comma``) decides first, so long
    free text is rejected at its first character; only matching values are
    stripped and cast.  Forms such as ``1d``, ``NaN`` or ``inf`` never pass.
    """
    s = c.cast("string")
    mark = "[.,]" if decimal_comma else r"\."
    pattern = (r"(?U)^[\s\x1c-\x1f]*[+-]?([0-9]+(" + mark + r"[0-9]*)?|" + mark + r"[0-9]+)"
               r"([eE][+-]?[0-9]+)?[\s\x1c-\x1f]*$")
    text = F.translate(s, ",", ".") if decimal_comma else s
    return F.when(s.rlike(pattern), F.regexp_replace(text, EDGE_SPACE_PATTERN, "").try_cast("double"))


def coerce_numeric(df: DataFrame, cols: Sequence[str], decimal_comma: bool = False) -> DataFrame:
    wanted = set(cols)
    return df.select(*[numeric_text(q(c), decimal_comma).alias(c) if c in wanted else q(c)
                       for c in df.columns])


def promotion_plan(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: promoted when every non-NULL value is a number and there is one."""
    cols = list(cols or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        v = q(c)
        aggs += [F.count(v).alias(f"nn{i}"),
                 F.count_if(v.isNotNull() & numeric_text(v).isNull()).alias(f"bad{i}")]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("columna"),
                      ((F.col(f"bad{i}") == 0) & (F.col(f"nn{i}") > 0)).alias("promovida"),
                      F.col(f"bad{i}").alias("no_numericos")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*items)))


def promote_numeric(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast columns whose non-NULL values all parse; returns (plan, promoted frame)."""
    plan = promotion_plan(df)
    chosen = {r["columna"] for r in plan.filter("promovida").collect()}
    out = df.select(*[numeric_text(q(c)).alias(c) if c in chosen else q(c) for c in df.columns])
    return plan, out


# ---------------------------------------------------------------- booleans

def parse_boolean(c: Column, truthy: Sequence[str] = TRUE_TOKENS, falsy: Sequence[str] = FALSE_TOKENS,
                  strip: bool = False) -> Column:
    """Lower-cased token to boolean; anything else (NULL included) to NULL.

    White space at both ends is passed over when ``strip``.
    """
    v = c.cast("string")
    if strip:
        v = F.regexp_replace(v, EDGE_SPACE_PATTERN, "")
    v = F.lower(v)
    return F.when(v.isin(list(truthy)), F.lit(True)).when(v.isin(list(falsy)), F.lit(False))


def parse_booleans(df: DataFrame, cols: Sequence[str], **kw) -> DataFrame:
    wanted = set(cols)
    return df.select(*[parse_boolean(q(c), **kw).alias(c) if c in wanted else q(c) for c in df.columns])


# ------------------------------------------------------------------- dates

# Shapes a value must have before each date format is tried: digits and the
# format's separators only.  Spark's parser accepts nothing else, and trying
# it on free text costs an exception per value.
DATE_SHAPES = (r"^[0-9]+-[0-9]+-[0-9]+$", r"^[0-9]+/[0-9]+/[0-9]+$", r"^[0-9]+/[0-9]+/[0-9]+$")


def _date_candidates(c: Column) -> list[Column]:
    s = c.cast("string")
    return [F.when(s.rlike(shape), F.try_to_date(s, fmt)) for fmt, shape in zip(DATE_FORMATS, DATE_SHAPES)]


def iso_date(c: Column) -> Column:
    """A full ISO date or timestamp, as a date; anything else NULL."""
    s = c.cast("string")
    return F.when(s.rlike(ISO_PATTERN), F.to_date(F.try_to_timestamp(F.regexp_replace(s, "T", " ")))
                  ).otherwise(F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")))


def date_plan(df: DataFrame, cols: Sequence[str], threshold: float = 0.8) -> list[dict]:
    """Choose one format per column from one aggregation over all rows.

    The first format parsing at least ``threshold`` of all rows wins, else
    full ISO dates; the column is only converted when every parsed date lies
    in 1900-01-01..2100-12-31.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        cands = _date_candidates(q(c)) + [iso_date(q(c))]
        for j, p in enumerate(cands):
            aggs += [F.count(p).alias(f"n{i}_{j}"), F.min(p).alias(f"lo{i}_{j}"), F.max(p).alias(f"hi{i}_{j}")]
    row = df.agg(*aggs).first()
    rows = row["rows"] or 0
    plans = []
    import datetime as dt
    lo_ok, hi_ok = dt.date.fromisoformat(DATE_MIN), dt.date.fromisoformat(DATE_MAX)
    for i, c in enumerate(cols):
        choice, share = None, None
        for j in range(len(DATE_FORMATS)):
            sh = row[f"n{i}_{j}"] / rows if rows else 0.0
            if sh >= threshold:
                choice, share = j, sh
                break
        if choice is None:
            choice = len(DATE_FORMATS)
            share = row[f"n{i}_{choice}"] / rows if rows else 0.0
        lo, hi = row[f"lo{i}_{choice}"], row[f"hi{i}_{choice}"]
        in_range = lo is None or (lo >= lo_ok and hi <= hi_ok)
        plans.append({"columna": c, "formato": (DATE_FORMATS + ("iso",))[choice], "cuota": share,
                      "index": choice, "en_rango": in_range})
    return plans


def parse_dates(df: DataFrame, cols: Sequence[str], threshold: float = 0.8,
                require_share: bool = False) -> tuple[DataFrame, list[dict]]:
    """Parse each column with its chosen format; out-of-range columns stay text.

    Returns the frame and the per-column plan (format, share, range check),
    which reports any column left as text.
    """
    plans = {p["columna"]: p for p in date_plan(df, cols, threshold)}
    out = []
    for c in df.columns:
        p = plans.get(c)
        if p is None or not p["en_rango"] or (require_share and p["cuota"] < threshold):
            out.append(q(c))
            continue
        cand = (_date_candidates(q(c)) + [iso_date(q(c))])[p["index"]]
        out.append(cand.alias(c))
    return df.select(*out), list(plans.values())


# --------------------------------------------------------- type inference

def infer_type_plan(df: DataFrame, threshold: float = 0.8, min_valid: int = 5) -> list[dict]:
    """Boolean, date, number or text for every text column, by shares over all rows.

    One aggregation computes, per column, the boolean-token test, the parse
    counts and ranges of every date candidate and the number parse count.
    Returns one dict per text column: ``columna``, ``tipo``, ``cuota`` (the
    winning share) and, for dates, the index of the chosen format.
    """
    cols = string_columns(df)
    import datetime as dt
    aggs = [F.count(F.lit(1)).alias("rows")]
    tokens = list(TRUE_TOKENS + FALSE_TOKENS)
    for i, c in enumerate(cols):
        v = q(c)
        aggs.append(F.count_if(v.isNotNull() & ~F.coalesce(F.lower(v).isin(tokens), F.lit(False))).alias(f"nb{i}"))
        for j, p in enumerate(_date_candidates(v) + [iso_date(v)]):
            aggs += [F.count(p).alias(f"d{i}_{j}"), F.min(p).alias(f"lo{i}_{j}"), F.max(p).alias(f"hi{i}_{j}")]
        aggs.append(F.count(numeric_text(v, decimal_comma=True)).alias(f"num{i}"))
    row = df.agg(*aggs).first()
    rows = row["rows"] or 0
    lo_ok, hi_ok = dt.date.fromisoformat(DATE_MIN), dt.date.fromisoformat(DATE_MAX)
    result = []
    for i, c in enumerate(cols):
        if row[f"nb{i}"] == 0:
            result.append({"columna": c, "tipo": "boolean", "cuota": None})
            continue
        chosen = None
        for j in range(len(DATE_FORMATS)):
            if rows and row[f"d{i}_{j}"] / rows >= threshold:
                chosen = j
                break
        if chosen is None:
            chosen = len(DATE_FORMATS)
        share = row[f"d{i}_{chosen}"] / rows if rows else 0.0
        lo, hi = row[f"lo{i}_{chosen}"], row[f"hi{i}_{chosen}"]
        if share >= threshold and lo is not None and lo >= lo_ok and hi <= hi_ok:
            result.append({"columna": c, "tipo": "date", "cuota": share, "formato": chosen})
            continue
        nshare = row[f"num{i}"] / rows if rows else 0.0
        if nshare >= threshold and row[f"num{i}"] >= min_valid:
            result.append({"columna": c, "tipo": "double", "cuota": nshare})
            continue
        result.append({"columna": c, "tipo": "string", "cuota": None})
    return result


def infer_types(df: DataFrame, threshold: float = 0.8, min_valid: int = 5) -> DataFrame:
    """:func:`infer_type_plan` as a ``(columna, tipo, cuota)`` frame."""
    plan = infer_type_plan(df, threshold, min_valid)
    return df.sparkSession.createDataFrame([(p["columna"], p["tipo"], p["cuota"]) for p in plan],
                                           "columna string, tipo string, cuota double")


def apply_types(df: DataFrame, plan: list[dict]) -> DataFrame:
    """Cast columns by an :func:`infer_type_plan`; dates use the format the plan chose."""
    by_col = {p["columna"]: p for p in plan}
    out = []
    for c in df.columns:
        p = by_col.get(c)
        t = p["tipo"] if p else None
        if t == "boolean":
            out.append(parse_boolean(q(c)).alias(c))
        elif t == "date":
            out.append((_date_candidates(q(c)) + [iso_date(q(c))])[p["formato"]].alias(c))
        elif t == "double":
            out.append(numeric_text(q(c), decimal_comma=True).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


# ------------------------------------------------------- sparse and missing

def null_shares(df: DataFrame) -> DataFrame:
    """``(columna, proporcion_nulos)``: NULL cells over all rows, per column."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(q(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    items = [F.struct(F.lit(c).alias("columna"),
                      F.try_divide(F.col(f"n{i}").cast("double"), F.col("rows").cast("double"))
                      .alias("proporcion_nulos")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*items)))


def sparse_column_report(df: DataFrame, max_null: float = 0.5) -> DataFrame:
    return null_shares(df).withColumn("eliminada", F.coalesce(F.col("proporcion_nulos") > max_null,
                                                              F.lit(False)))


def drop_sparse_columns(df: DataFrame, max_null: float = 0.5) -> tuple[DataFrame, list[str]]:
    """Drop columns whose NULL share is strictly above ``max_null``."""
    dropped = [r["columna"] for r in sparse_column_report(df, max_null).filter("eliminada").collect()]
    return df.drop(*dropped), dropped


def impute_median(df: DataFrame, cols: Sequence[str] | None = None,
                  exclude: Iterable[str] = ("id",)) -> DataFrame:
    """NULLs of numeric columns become the exact interpolated median; filled columns are double."""
    cols = list(cols if cols is not None else numeric_columns(df, exclude))
    if not cols:
        return df
    med = {c: found[0] for c, found in exact_quantiles(df, cols, [0.5]).items()}
    return df.select(*[F.coalesce(q(c).cast("double"), F.lit(med[c]).cast("double")).alias(c) if c in med
                       else q(c) for c in df.columns])


# ----------------------------------------------------------- duplicates

def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal.  Partial aggregation removes repeats map-side."""
    return df.dropDuplicates()


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key.

    Without ``order_by`` a hash of the whole row picks the survivor, which
    favours neither NULLs nor low values.  The ``min(struct)`` aggregate is
    deterministic on retries and combined map-side, so a key holding a third
    of the rows costs no more than any other.  With ``order_by`` (a total order) the first row in that
    order survives, via ``min_by``.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*[q(k) for k in keys]).distinct()
    row = F.struct(*[q(c).alias(c) for c in others])
    if order_by:
        agg = F.min_by(row, F.struct(*order_by))
    else:
        agg = F.min(F.struct(F.xxhash64(*[q(c) for c in df.columns]).alias("hash"), row.alias("row")))["row"]
    return df.groupBy(*[q(k) for k in keys]).agg(agg.alias("__row")).select(
        *[q(k) for k in keys], *[F.col(f"__row.`{c}`").alias(c) for c in others]).select(
        *[q(c) for c in df.columns])


# ------------------------------------------------------------- categories

def normalize_category(c: Column, synonyms: dict[str, str] = CATEGORY_SYNONYMS) -> Column:
    """Strip Unicode white space, lower-case, then map synonyms."""
    v = F.lower(F.regexp_replace(c, EDGE_SPACE_PATTERN, ""))
    mapping = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, v), v)


def normalize_categories(df: DataFrame, cols: Sequence[str] | None = None,
                         synonyms: dict[str, str] = CATEGORY_SYNONYMS) -> DataFrame:
    wanted = set(cols or string_columns(df))
    return df.select(*[normalize_category(q(c), synonyms).alias(c) if c in wanted else q(c)
                       for c in df.columns])


# ----------------------------------------------------------------- ranges

def in_range(c: Column, low=None, high=None, low_open: bool = False, high_open: bool = False) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((c > low) if low_open else (c >= low))
    if high is not None:
        cond = cond & ((c < high) if high_open else (c <= high))
    return cond


def null_outside_range(df: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """Values outside their rule become NULL; rows stay.

    ``rules`` maps a column to ``in_range`` keyword arguments.
    """
    return df.select(*[F.when(in_range(q(c), **rules[c]), q(c)).alias(c) if c in rules else q(c)
                       for c in df.columns])


def null_if_exceeds(df: DataFrame, col: str, limit_col: str) -> DataFrame:
    """NULL where ``col`` exceeds ``limit_col``; a NULL limit keeps the value."""
    return df.withColumn(col, F.when(q(col) > q(limit_col), F.lit(None)).otherwise(q(col)))


def clip(c: Column, low, high) -> Column:
    """Clip to [low, high]; NULL stays NULL (``least``/``greatest`` alone would not)."""
    x = c.cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.lit(low).cast("double")), F.lit(high).cast("double")))


def winsorize(df: DataFrame, cols: Sequence[str], lower: float = 0.01, upper: float = 0.99,
              approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Clip columns to their ``lower``/``upper`` quantiles (exact by default); clipped columns are double."""
    from tidemark.operators.stats import approx_column_quantiles
    qs = (approx_column_quantiles(df, cols, [lower, upper], accuracy) if approximate
          else exact_quantiles(df, cols, [lower, upper]))
    out = []
    for c in df.columns:
        if c in qs:
            lo, hi = qs[c]
            out.append((clip(q(c), lo, hi) if lo is not None else q(c).cast("double")).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def cap_iqr(df: DataFrame, cols: Sequence[str] | None = None, factor: float = 1.5,
            exclude: Iterable[str] = ("id",)) -> DataFrame:
    """Clip numeric columns to the Tukey fences; zero, non-finite or missing IQR leaves a column as is.

    Capped columns (and those left as is) become double.
    """
    cols = list(cols if cols is not None else numeric_columns(df, exclude))
    qs = exact_quantiles(df, cols, [0.25, 0.75])
    out = []
    for c in df.columns:
        if c not in qs:
            out.append(q(c))
            continue
        q1, q3 = qs[c]
        iqr = None if q1 is None else q3 - q1
        if iqr is None or iqr == 0 or iqr != iqr or iqr in (float("inf"), float("-inf")):
            out.append(q(c).cast("double").alias(c))
        else:
            out.append(clip(q(c), q1 - factor * iqr, q3 + factor * iqr).alias(c))
    return df.select(*out)


def require_complete(df: DataFrame, all_of: Sequence[str] = (), any_of: Sequence[str] = ()) -> DataFrame:
    """Rows with every ``all_of`` column and at least one ``any_of`` column present."""
    cond = F.lit(True)
    for c in all_of:
        cond = cond & q(c).isNotNull()
    if any_of:
        some = F.lit(False)
        for c in any_of:
            some = some | q(c).isNotNull()
        cond = cond & some
    return df.filter(cond)


def promote_numeric_text_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`promote_numeric` restricted to text columns; typed columns keep their type."""
    texts = string_columns(df)
    if not texts:
        return df.sparkSession.createDataFrame([], "columna string, promovida boolean, no_numericos bigint"), df
    plan = promotion_plan(df, texts)
    chosen = {r["columna"] for r in plan.filter("promovida").collect()}
    out = df.select(*[numeric_text(q(c)).alias(c) if c in chosen else q(c) for c in df.columns])
    return plan, out
