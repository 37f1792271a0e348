"""Joins, top-k, grouped maxima and ordered aggregation.

All joins are equi-joins left to Catalyst and adaptive execution: small
dimension sides become broadcast hash joins once their runtime size is known
to be under ``spark.sql.autoBroadcastJoinThreshold``; large sides shuffle on
the key and hot keys are split by the skew-join rule.  Nothing here forces a
broadcast of a side whose size is not bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def snowflake_join(fact: DataFrame, chain: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Inner-join ``fact`` along a chain of (dimension, fact column, dimension key).

    Each step joins on ``current[fact column] == dimension[key]``; rows whose
    reference dangles or is NULL are dropped, as an inner join does.
    """
    out = fact
    for dim, left_col, right_key in chain:
        out = out.join(dim, out[left_col] == dim[right_key], "inner")
    return out


def role_playing_join(fact: DataFrame, dim: DataFrame, key: str,
                      roles: dict[str, dict[str, str]]) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a fact column to ``{dimension column: output name}``;
    each role joins a renamed copy of the dimension (inner).
    """
    out = fact
    for fact_col, columns in roles.items():
        renamed = dim.select(F.col(key).alias(f"__{fact_col}_key"),
                             *[F.col(c).alias(n) for c, n in columns.items()])
        out = out.join(renamed, out[fact_col] == renamed[f"__{fact_col}_key"], "inner") \
                 .drop(f"__{fact_col}_key")
    return out


def having_status(cases: DataFrame, log: DataFrame, states: DataFrame,
                  predicate: Column, case_key: str = "id",
                  log_case: str = "proceso", log_state: str = "estado",
                  state_key: str = "id") -> DataFrame:
    """Cases with at least one log row whose state satisfies ``predicate``.

    A correlated EXISTS written as two semi joins, so repeated log rows never
    multiply cases.
    """
    hits = log.join(states.filter(predicate), log[log_state] == states[state_key], "left_semi")
    return cases.join(hits, cases[case_key] == hits[log_case], "left_semi")


def lacking_status(cases: DataFrame, log: DataFrame, states: DataFrame,
                   predicate: Column, case_key: str = "id",
                   log_case: str = "proceso", log_state: str = "estado",
                   state_key: str = "id") -> DataFrame:
    """Cases with no log row whose state satisfies ``predicate`` (NOT EXISTS).

    Cases without any log row qualify.
    """
    hits = log.join(states.filter(predicate), log[log_state] == states[state_key], "left_semi")
    return cases.join(hits, cases[case_key] == hits[log_case], "left_anti")


def first_status_date(log: DataFrame, states: DataFrame, predicate: Column,
                      log_case: str = "proceso", log_state: str = "estado",
                      log_date: str = "fecha", state_key: str = "id") -> DataFrame:
    """Per case with a matching log row: the earliest non-NULL matching date.

    Returns ``(proceso, first_date)``; ``first_date`` is NULL when all the
    case's matching rows are undated.  Partial aggregation collapses repeated
    rows and hot cases before the shuffle.
    """
    hits = log.join(states.filter(predicate), log[log_state] == states[state_key], "left_semi")
    return hits.groupBy(log_case).agg(F.min(log_date).alias("first_date"))


def ranked_top_k(df: DataFrame, order_by: Sequence[Column], k: int = 10,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k.

    The sort is a ``TakeOrderedAndProject`` (per-partition top-k, then a
    k-row merge); the numbering window only ever sees those k rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def group_max_with_ties(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum of its group.

    Rows with a NULL group key are dropped, as a join back on the key would.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys)
    return (df.filter(cond)
              .withColumn("__max", F.max(measure).over(w))
              .filter(F.col(measure) == F.col("__max"))
              .drop("__max"))


def ordered_array_agg(df: DataFrame, keys: Sequence[str], value: Column,
                      order_by: Sequence[Column], where: Column | None = None,
                      name: str = "values", part: Column | None = None,
                      measures: dict[str, tuple[Callable, Column]] | None = None) -> DataFrame:
    """An ordered, optionally filtered array per group; empty rather than NULL.

    Sorting is done on ``struct(order keys..., value)`` so the order is part
    of the value and needs no global sort.  Callers control NULL placement
    by leading with ``isNull`` flags.

    For very large groups, ``part`` cuts the order into ranges: a number, never NULL, that
    does not fall as the order rises, such as the month of a leading date.  The parts of a group are
    sorted by different tasks and then only joined.  ``measures`` adds further columns: a name and
    ``F.sum``, ``F.min`` or ``F.max`` with what to apply it to.
    """
    item = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order_by)], value.alias("v"))
    if where is not None:
        item = F.when(where, item)
    in_order = F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"])
    measures = measures or {}
    totals = [f(c).alias(n) for n, (f, c) in measures.items()]
    if part is None:
        return df.groupBy(*keys).agg(in_order.alias(name), *totals)
    parts = df.groupBy(*keys, part.alias("__part")).agg(in_order.alias("__items"), *totals)
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("__part", "__items"))), lambda x: x["__items"]))
    return parts.groupBy(*keys).agg(joined.alias(name), *[f(n).alias(n) for n, (f, _) in measures.items()])


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Multi-key sort with PostgreSQL placement: NULL last ascending, first descending."""
    cols = []
    for name, direction in keys:
        c = F.col(name)
        cols.append(c.desc_nulls_first() if direction.lower().startswith("d") else c.asc_nulls_last())
    return df.orderBy(*cols)


def if_small(df: DataFrame, rows: int = 10_000) -> DataFrame:
    """The lookup table ``df``, marked for broadcast if it has at most ``rows`` rows, so that facts stay where they are."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def lookup_keys(df: DataFrame, dim: DataFrame, col: str, dim_name: str = "name",
                dim_id: str = "id", out: str | None = None) -> DataFrame:
    """Swap a name column for its surrogate key (left join; NULL name -> NULL key)."""
    out = out or f"{col}_id"
    d = dim.select(F.col(dim_name).alias("__name"), F.col(dim_id).alias(out))
    return df.join(d, df[col] == d["__name"], "left").drop("__name")


def ordered_string_agg(df: DataFrame, keys: Sequence[str], value: Column, order_by: Sequence[Column],
                       sep: str = ", ", empty: str | None = None, name: str = "text", part: Column | None = None) -> DataFrame:
    """Values joined in an explicit order per group; ``empty`` when a group has none.

    NULL values are skipped, as SQL ``string_agg`` does.  ``part`` is as in :func:`ordered_array_agg`.
    """
    arr = ordered_array_agg(df, keys, value, order_by, where=value.isNotNull(), name="__vals", part=part)
    text = F.array_join("__vals", sep)
    if empty is not None:
        text = F.when(F.size("__vals") > 0, text).otherwise(F.lit(empty))
    return arr.withColumn(name, text).drop("__vals")


def filter_rows(df: DataFrame, equals: dict | None = None, isin: dict | None = None,
                is_true: Sequence[str] = (), not_null: Sequence[str] = ()) -> DataFrame:
    """Rows passing every given predicate; a NULL value never passes.

    ``equals`` maps a column to a value, ``isin`` to a list of values;
    ``is_true`` columns must be TRUE and ``not_null`` columns present.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    for c, vs in (isin or {}).items():
        cond = cond & F.coalesce(F.col(c).isin(list(vs)), F.lit(False))
    for c in is_true:
        cond = cond & F.coalesce(F.col(c) == F.lit(True), F.lit(False))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)
