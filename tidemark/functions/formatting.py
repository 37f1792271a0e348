"""Text formatting of numbers and dates for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(c: Column, scale: int = 6) -> Column:
    """A number in plain notation with at most ``scale`` decimals.

    Trailing fractional zeros are removed but the point is kept, so 42 prints
    as ``42.`` and 158.4600 as ``158.46``.  NULL stays NULL.
    """
    if scale < 1:
        raise ValueError("scale must be at least 1")
    text = c.cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(text, r"0+$", "")


def rounded_number(c: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, then print as :func:`plain_number`."""
    return plain_number(F.round(c, scale), scale)


def day_month_year(c: Column) -> Column:
    """A date as ``DD-MM-YYYY``."""
    return F.date_format(c, "dd-MM-yyyy")


def empty_if_null(c: Column) -> Column:
    """Print NULL as the empty string, as ``%s`` formatting of a NULL does."""
    return F.coalesce(c.cast("string"), F.lit(""))


def format_fields(template: str, cols: list[Column], defaults: list[str | None] | None = None) -> Column:
    """``%s`` template filled with columns; a NULL prints as its default, or as empty.

    Spark's ``format_string`` would print a NULL argument as ``null``.
    """
    defaults = defaults or [None] * len(cols)
    args = [F.coalesce(c.cast("string"), F.lit(d if d is not None else "")) for c, d in zip(cols, defaults)]
    return F.format_string(template, *args)
