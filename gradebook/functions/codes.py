"""Column expressions for text cleanup and code normalisation.

Codes (admission numbers, subject codes, branch ids) arrive in mixed case and
with stray spaces. Every join compares them trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradebook.functions._col import ColumnLike, col

# White space removed at both ends of form text: space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip(c: ColumnLike) -> Column:
    """Text with surrounding white space removed; NULL stays NULL."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def code(c: ColumnLike) -> Column:
    """A code as joins compare it: trimmed and upper-cased."""
    return F.upper(strip(c))


def given(c: ColumnLike) -> Column:
    """Trimmed form text, or NULL when it is NULL or blank."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: ColumnLike) -> Column:
    """True when the text is NULL or only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def as_int(c: ColumnLike) -> Column:
    """Trimmed text as an INT when it is an optional sign and ASCII digits, else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def as_long(c: ColumnLike) -> Column:
    """Trimmed text as a BIGINT when it is an optional sign and ASCII digits, else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
