"""Nested records: flatten to columns or rows named by path, project onto a fixed shape, pick XML fields by alias."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.cleaning import EDGE_SPACE_PATTERN


def _leaves(dtype: T.DataType, path: list[str], expr: Column, sizes: dict[str, int], sep: str):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _leaves(f.dataType, path + [f.name], expr.getField(f.name), sizes, sep)
    elif isinstance(dtype, T.ArrayType):
        key = sep.join(path)
        for i in range(sizes.get(key, 0)):
            yield from _leaves(dtype.elementType, path + [str(i)], F.get(expr, i), sizes, sep)
    else:
        yield sep.join(path), expr


def _array_paths(dtype: T.DataType, path: list[str], expr: Column):
    """Path, element type and expression of the outermost lists."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _array_paths(f.dataType, path + [f.name], expr.getField(f.name))
    elif isinstance(dtype, T.ArrayType):
        yield path, dtype.elementType, expr


def flatten_nested(df: DataFrame, sep: str = "_", sort_columns: bool = True) -> DataFrame:
    """Leaves become columns named by their path; list members become ``a_0``, ``a_1``...

    A NULL parent gives NULL leaves; lists are widened to the longest list
    (one aggregation of ``max(size)`` for each depth of lists), and an
    always-empty list vanishes.
    """
    arrays = [a for f in df.schema.fields for a in _array_paths(f.dataType, [f.name], F.col(f"`{f.name}`"))]
    sizes: dict[str, int] = {}
    while arrays:
        row = df.agg(*[F.max(F.size(e)).alias(f"s{i}") for i, (_, _, e) in enumerate(arrays)]).first()
        longest = [max(row[f"s{i}"] or 0, 0) for i in range(len(arrays))]
        sizes |= {sep.join(path): n for (path, _, _), n in zip(arrays, longest)}
        arrays = [a for (path, element, e), n in zip(arrays, longest) for i in range(n)
                  for a in _array_paths(element, path + [str(i)], F.get(e, i))]
    cols = [(name, e) for f in df.schema.fields
            for name, e in _leaves(f.dataType, [f.name], F.col(f"`{f.name}`"), sizes, sep)]
    if sort_columns:
        cols.sort(key=lambda x: x[0])
    return df.select(*[e.alias(n) for n, e in cols])


def project_nested(df: DataFrame, shape: dict, root: bool = True) -> list[Column] | Column:
    """Build columns of a fixed nested ``shape``.

    ``shape`` maps output names to either a source column path (``"a.b"``),
    ``None`` (an absent field, NULL) or another dict (a struct that is
    always present, with NULL fields when its sources are missing).
    """
    def build(spec):
        if isinstance(spec, dict):
            return F.struct(*[build(v).alias(k) for k, v in spec.items()])
        if spec is None:
            return F.lit(None)
        if isinstance(spec, Column):
            return spec
        return F.col(spec)
    cols = [build(v).alias(k) for k, v in shape.items()]
    return df.select(*cols) if root else cols


def strip_text(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def xml_field(xml: Column, names: Sequence[str]) -> Column:
    """Text of the element named by one of ``names`` in the XML element ``xml``, up to its own first child.

    The first direct child whose tag equals a name in any case counts, even if it is
    empty.  Without one, the names are tried in turn on the elements further inside, in exact case.
    """
    for name in names:
        if not re.fullmatch(r"[^\W\d][\w.\-]*", name):
            raise ValueError(f"not an XML name: {name!r}")
    lower = {c for name in names for c in name.lower() if len(c.upper()) == 1 and c.upper() != c}
    small = "".join(sorted(lower))
    tag = f"translate(name(), '{small.upper()}', '{small}')"
    child = f"/*/*[contains('|{'|'.join(n.lower() for n in names)}|', concat('|', {tag}, '|'))]"
    text = F.lit("")
    for element in reversed([child, *(f"/*/*//{name}" for name in names)]):
        own_text = F.xpath_string(xml, F.lit(f"({element})[1]/text()[not(preceding-sibling::*)]"))
        text = F.when(F.xpath_boolean(xml, F.lit(element)), own_text).otherwise(text)
    return text


def extract_fields(elements: DataFrame, aliases: dict[str, Sequence[str]], id_field: str | None = "id") -> DataFrame:
    """Pick each output field of XML elements (column ``xml``) by its aliases, as :func:`xml_field` does.

    For ``id_field`` an attribute of that name comes first, if it is not empty.
    Values are stripped of white space; a missing field is the empty string.
    """
    out = []
    for field, names in aliases.items():
        value = strip_text(xml_field(F.col("xml"), names))
        if field == id_field:
            attribute = F.xpath_string("xml", F.lit(f"/*/@{field}"))
            value = F.when(attribute != "", strip_text(attribute)).otherwise(value)
        out.append(F.coalesce(value, F.lit("")).alias(field))
    return elements.select(*out)


def _leaf_array(dtype: T.DataType, value: Column, path: Column) -> Column:
    """All leaves of ``value`` as (path, text) pairs, to every depth."""
    def below(step: Column) -> Column:
        return F.concat(path, F.lit("."), step)

    if isinstance(dtype, T.StructType) and dtype.fields:
        inner = F.concat(*[_leaf_array(f.dataType, value.getField(f.name), below(F.lit(f.name))) for f in dtype.fields])
    elif isinstance(dtype, T.ArrayType):
        inner = F.flatten(F.transform(value, lambda x, i: _leaf_array(dtype.elementType, x, below(i.cast("string")))))
    else:
        return F.array(F.struct(path.alias("ruta"), value.cast("string").alias("valor")))
    missing = F.array(F.struct(path.alias("ruta"), F.lit(None).cast("string").alias("valor")))
    return F.when(value.isNull(), missing).otherwise(inner)


def leaf_rows(records: DataFrame, id_field: str, name: str = "doc_id") -> DataFrame:
    """One row for each leaf of nested records: ``name`` (the record's id), ``ruta`` and ``valor``.

    ``ruta`` joins field names and list positions, from 0, with points.  ``valor`` is
    the value as text.  A NULL leaf, list or struct is one row with a NULL value; an empty list gives no row.
    """
    leaves = [_leaf_array(f.dataType, F.col(f"`{f.name}`"), F.lit(f.name)) for f in records.schema.fields]
    return records.select(F.col(f"`{id_field}`").alias(name), F.inline(F.concat(*leaves)))
