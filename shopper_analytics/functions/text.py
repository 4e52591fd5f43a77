"""Text parsing and report layouts as column expressions.

Delivered CSV lines are split on commas only and read by position. A field
counts as a number only when it is an optional sign and ASCII digits that fit
the column type; everything else reads as null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import col_of

# Characters trimmed from every delivered field: space, tab and carriage return.
FIELD_TRIM = " \t\r"
BYTE_ORDER_MARK = "﻿"

SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
UNSIGNED_INTEGER = r"^[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Report line layouts over (rank, key, count).
RANKING_LAYOUTS = {
    "tab": "%d: %s, \t%d",
    "tuple": "(%d,%s: %d)",
}


def trim_field(c) -> Column:
    return F.btrim(col_of(c), F.lit(FIELD_TRIM))


def split_fields(line, sep: str = ",") -> Column:
    """Array of the line's fields, each trimmed; a trailing empty field is kept."""
    return F.transform(F.split(col_of(line), sep, -1), trim_field)


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position``, null when the line is shorter."""
    return F.get(fields, position - 1)


def strip_bom(c) -> Column:
    return F.regexp_replace(col_of(c), "^" + BYTE_ORDER_MARK, "")


def is_header(fields: Column, first_name: str = "user_id") -> Column:
    """A header line names ``first_name`` in its first field, after any byte-order mark."""
    return trim_field(strip_bom(field(fields, 1))) == F.lit(first_name)


def is_blank_line(line) -> Column:
    return trim_field(col_of(line)) == F.lit("")


def parse_integer(text, data_type: str = "bigint") -> Column:
    """Optional sign and ASCII digits in range for ``data_type``; anything else is null.

    The regular expression gate keeps decimals, exponents, words and
    full-width digits out, which a plain cast would partly accept.
    """
    t = col_of(text)
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast(data_type))


def format_ranking(rank, key, count, layout: str = "tab") -> Column:
    """One report line for a ranked row, in the ``tab`` or ``tuple`` layout."""
    try:
        pattern = RANKING_LAYOUTS[layout]
    except KeyError:
        raise ValueError(f"unknown ranking layout {layout!r}; use one of {sorted(RANKING_LAYOUTS)}")
    return F.format_string(pattern, col_of(rank), col_of(key).cast("string"), col_of(count))


def share_text(proportion, digits: int = 4) -> Column:
    """A share as text with exactly ``digits`` decimals and a leading zero, e.g. ``0.6722``."""
    return F.format_string(f"%.{digits}f", col_of(proportion))
