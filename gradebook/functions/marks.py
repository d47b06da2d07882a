"""Column expressions over marks: parsing, validation, clamping and totals.

Posted marks are text as typed into the entry form. Three readings exist:

* the portal server's: whole numbers only, anything else is NULL
  (:func:`whole_number`);
* the form's decimal reading, used by validation and clamping
  (:func:`decimal_number`);
* validation: blank, or a multiple of 0.5 between 0 and the field's maximum
  (:func:`mark_is_valid`).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions._col import ColumnLike, col
from gradebook.functions.codes import WHITE_SPACE, is_blank, strip
from gradebook.scheme import DEFAULT, Scheme

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A decimal whose fraction is empty, all zeros, or 5 followed by zeros is a
# whole or half number; checked on the text so long fractions stay exact.
HALF_STEP = r"^[+-]?[0-9]+(\.(0+|50*))?$"


def _spaced(shape: str) -> str:
    """``shape`` with white space allowed around it, so that text need not be trimmed first."""
    return f"^[{WHITE_SPACE}]*{shape[1:-1]}[{WHITE_SPACE}]*$"


def whole_number(c: ColumnLike) -> Column:
    """Trimmed text of an optional sign and ASCII digits as DOUBLE; anything else NULL."""
    t = strip(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("double"))


def decimal_number(c: ColumnLike) -> Column:
    """Trimmed text of an optional sign, digits and an optional fraction as DOUBLE, else NULL."""
    # The cast itself ignores white space around a number.
    return F.when(col(c).rlike(_spaced(DECIMAL_NUMBER)), col(c).try_cast("double"))


def clamp(value: ColumnLike, maximum: float) -> Column:
    """Above the maximum becomes the maximum, negative becomes 0, NULL stays NULL."""
    v = col(value)
    return F.when(v > maximum, F.lit(maximum)).when(v < 0, F.lit(0.0)).otherwise(v)


def mark_is_valid(c: ColumnLike, maximum: float) -> Column:
    """Blank, or a half-step decimal from 0 to ``maximum``. Never NULL."""
    v = col(c).try_cast("double")
    ok = col(c).rlike(_spaced(HALF_STEP)) & (v >= 0) & (v <= maximum)
    return F.coalesce(ok, F.lit(False)) | is_blank(c)


def marks_are_valid(columns: dict[str, ColumnLike], scheme: Scheme = DEFAULT) -> Column:
    """True when no mark field is invalid. Never NULL."""
    return reduce(and_, (mark_is_valid(columns[name], hi) for name, hi in scheme.maxima))


def bad_mark_fields(columns: dict[str, ColumnLike], scheme: Scheme = DEFAULT) -> Column:
    """Names of the invalid mark fields, in entry-form order; empty when all are valid."""
    flags = [
        F.when(~mark_is_valid(columns[name], hi), F.lit(name)) for name, hi in scheme.maxima
    ]
    return F.array_compact(F.array(*flags))


def posted_mark(c: ColumnLike) -> Column:
    """A valid posted mark as a number; blank gives NULL."""
    return decimal_number(c)


def total_of(*marks: ColumnLike) -> Column:
    """Sum of the marks with NULL as 0, or NULL when every mark is NULL."""
    cols = [col(m) for m in marks]
    all_null = F.lit(True)
    for m in cols:
        all_null = all_null & m.isNull()
    total = sum((F.coalesce(m, F.lit(0.0)) for m in cols[1:]), F.coalesce(cols[0], F.lit(0.0)))
    return F.when(~all_null, total)


def percentage(total: ColumnLike, scheme: Scheme = DEFAULT) -> Column:
    """Total as a percentage of the maximum total; multiplied first so halves stay exact."""
    return col(total) * F.lit(100.0) / F.lit(scheme.out_of)


def total_flag(total: ColumnLike, scheme: Scheme = DEFAULT) -> Column:
    """'perfect' at the maximum, 'low' when not NULL and below the low mark, else 'normal'."""
    t = col(total)
    return (
        F.when(t == scheme.perfect_total, F.lit("perfect"))
        .when(t < scheme.low_total, F.lit("low"))
        .otherwise(F.lit("normal"))
    )


def passed(total: ColumnLike, scheme: Scheme = DEFAULT) -> Column:
    """True at or above the pass mark; NULL totals are not passes."""
    return F.coalesce(col(total) >= scheme.pass_mark, F.lit(False))


def parse_marks(changes: DataFrame, half_marks: bool = False, scheme: Scheme = DEFAULT) -> DataFrame:
    """Posted mark columns as numbers.

    By default as the portal's server reads them: whole numbers only, so
    '7.5' becomes NULL. ``half_marks=True`` reads decimals, keeping valid
    half marks.
    """
    parse = decimal_number if half_marks else whole_number
    return changes.select(
        *[parse(c).alias(c) if c in scheme.mark_columns else F.col(c) for c in changes.columns]
    )


def clamp_marks(changes: DataFrame, scheme: Scheme = DEFAULT) -> DataFrame:
    """Posted mark columns read as decimals and clamped to 0 and each maximum."""
    maxima = dict(scheme.maxima)
    return changes.select(
        *[clamp(decimal_number(c), maxima[c]).alias(c) if c in maxima else F.col(c)
          for c in changes.columns]
    )
