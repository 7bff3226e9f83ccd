"""Column expressions for templating, ordered line aggregation and log message normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "(null)"
NO_LINES_TEXT = "None"


def fill_template(template: str, **fields: Column) -> Column:
    """Replace each `{name}` placeholder with that column's value; null if any value is null."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(fields[name].cast("string"))
    return F.concat(*parts)


def concat_ordered_lines(order_col: str, line: Column) -> Column:
    """Concatenate a group's non-null lines ordered by `order_col`, or return `NO_LINES_TEXT`.

    Use only for small groups, as all lines are collected into one array.
    """
    entry = F.when(line.isNotNull(), F.struct(order_col, line.alias("line")))
    entries = F.sort_array(F.collect_list(entry))
    return F.when(F.size(entries) > 0, F.array_join(entries["line"], "\n")).otherwise(
        NO_LINES_TEXT
    )


def first_line(message: Column | str) -> Column:
    """Return the first line of a log message, dropping any stack trace that follows."""
    return F.substring_index(message, "\n", 1)


def mask_numbers(text: Column | str) -> Column:
    """Replace each ASCII alphanumeric token that contains a digit with `#`."""
    # The lookbehind and possessive quantifiers keep matching linear-time on very long words.
    return F.regexp_replace(text, "(?<![A-Za-z])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")


def normalize_message(message: Column | str) -> Column:
    """Return a log message's first line with IDs and numbers masked and whitespace normalized."""
    return F.trim(F.regexp_replace(mask_numbers(first_line(message)), "[ \t]+", " "))
