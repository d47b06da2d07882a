"""Directory searches: free text, branch and semester filters as the pages apply them.

Blank parameters (None or '') do not filter. Text matches are literal,
case-insensitive substrings of the row's fields joined by single spaces, with
NULL fields as empty text, so NULL never matches the text 'none'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _blank(value: str | None) -> bool:
    return value is None or value == ""


def _text_match(fields: tuple[str, ...], text: str | None, null_token: str = "") -> Column:
    if _blank(text):
        return F.lit(True)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in fields]
    haystack = F.lower(F.concat_ws(" ", *parts))
    return haystack.contains(F.lit(text.lower()))


def _equal_ignoring_case(column: str, value: str | None, null_as_empty: bool = False) -> Column:
    if _blank(value):
        return F.lit(True)
    c = F.coalesce(F.col(column), F.lit("")) if null_as_empty else F.col(column)
    return F.coalesce(F.lower(c) == F.lit(value.lower()), F.lit(False))


def _same_number(column: str, value: str | None) -> Column:
    """The number's decimal text equals ``value``.

    Only canonical decimal text ('3', '-2', not '03' or '+3') is the text of a
    number, so it is compared as an integer, which reaches the Parquet scan
    as a pushed filter; any other text matches nothing.
    """
    if _blank(value):
        return F.lit(True)
    try:
        number = int(value)
    except ValueError:
        return F.lit(False)
    if str(number) != value or not -(2**31) <= number < 2**31:
        return F.lit(False)
    # A NULL semester gives NULL, which a filter treats as no match.
    return F.col(column) == F.lit(number)


def search_students(
    directory: DataFrame, text: str | None = None, branch: str | None = None,
    sem: str | None = None, null_token: str = "",
) -> DataFrame:
    """Student directory rows matching text over name, adm_no, reg_number and roll_number.

    A missing field is searched as ``null_token``; the page searched it as the
    text 'None', which ``null_token="None"`` reproduces.
    """
    return directory.where(
        _text_match(("name", "adm_no", "reg_number", "roll_number"), text, null_token)
        & _equal_ignoring_case("branch_id", branch, null_as_empty=True)
        & _same_number("sem_number", sem)
    )


def search_professors(
    directory: DataFrame, text: str | None = None, designation: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Professor directory rows matching text over name and email, designation and status."""
    return directory.where(
        _text_match(("name", "email"), text)
        & _equal_ignoring_case("designation", designation)
        & _equal_ignoring_case("status", status)
    )


def search_assignments(
    directory: DataFrame, text: str | None = None, branch: str | None = None,
    sem: str | None = None,
) -> DataFrame:
    """Assignment directory rows matching text over professor and subject names."""
    return directory.where(
        _text_match(("professor_name", "subject_name"), text)
        & _equal_ignoring_case("branch_id", branch)
        & _same_number("sem_number", sem)
    )
