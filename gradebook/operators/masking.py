"""A copy of the marks database without personal data, in which every join still works."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions.codes import code, is_blank
from gradebook.sources.tables import Database


def _digest(secret: str, kind: str, *values: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(secret), F.lit(kind), *values), 256)


def _letters(digest: Column) -> Column:
    return F.initcap(F.translate(F.substring(digest, 1, 9), "0123456789abcdef", "aeiouaeiklmnprst"))


def _number(digest: Column, at: int = 1) -> Column:
    return F.conv(F.substring(digest, at, 8), 16, 10)


# What stands for a value, made from its digest. Columns of one kind share their new values.
TEXTS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "adm_no": ("adm_no", lambda d: F.concat(F.lit("X"), F.upper(F.substring(d, 1, 32)))),
    "reg_number": ("reg_number", lambda d: F.concat(F.lit("R"), F.upper(F.substring(d, 1, 16)))),
    "name": ("name", lambda d: F.concat_ws(" ", _letters(d), _letters(F.reverse(d)))),
    "email": ("email", lambda d: F.concat(F.substring(d, 1, 32), F.lit("@masked.invalid"))),
    "email_id": ("email", lambda d: F.concat(F.substring(d, 1, 32), F.lit("@masked.invalid"))),
    "phone": ("phone", lambda d: F.concat(F.lit("00"), F.lpad(_number(d), 10, "0"))),
    "address": ("address", lambda d: F.concat_ws(" ", F.lit("House"), _number(d), _letters(F.reverse(d)))),
    "password_hash": ("password_hash", lambda d: F.concat(F.lit("masked:"), d)),
}


def _masked_text(column: str, secret: str) -> Column:
    kind, invented = TEXTS[column]
    return F.when(is_blank(column), F.col(column)).otherwise(invented(_digest(secret, kind, code(column))))


def _masked_id(column: str, secret: str) -> Column:
    """A number for each number, no two alike: halves mixed in turn can be traced back, so none meet."""
    low = F.lit(0xFFFFFFFF)
    halves = F.struct(F.shiftrightunsigned(column, 32).alias("a"), F.col(column).bitwiseAND(low).alias("b"))

    def mixed(s: Column, turn: Column) -> Column:
        by = _number(_digest(secret, column, turn.cast("string"), s["b"].cast("string"))).cast("long")
        return F.struct(s["b"].alias("a"), s["a"].bitwiseXOR(by).alias("b"))

    out = F.aggregate(F.sequence(F.lit(1), F.lit(4)), halves, mixed, lambda s: F.shiftleft(s["a"], 32).bitwiseOR(s["b"]))
    return F.when(F.col(column).isNotNull(), out)


def masked(db: Database, secret: str) -> Database:
    """The seven tables, row for row, with invented personal data.

    Codes, numbers and emails that are equal, trimmed and in upper case, stay equal in
    every table. Dates of birth keep their year. NULL and blank values stay. New values
    come from a keyed digest: without ``secret``, which must not be empty, nobody can work
    out the new value of a known one. No table is shuffled or joined.
    """
    if not secret:
        raise ValueError("a masked copy needs a secret")

    def column(name: str) -> Column:
        if name in TEXTS:
            return _masked_text(name, secret).alias(name)
        if name == "p_id":
            return _masked_id(name, secret).alias(name)
        return F.trunc(name, "year").alias(name) if name == "dob" else F.col(name)

    return Database(**{name: df.select(*map(column, df.columns)) for name, df in db.tables().items()})


def all_rows(db: Database) -> DataFrame:
    """The rows of all seven tables in one, with ``table_name`` and NULL where a table lacks a column."""
    types = {f.name: f.dataType for schema in schemas.DATABASE.values() for f in schema.fields}
    return reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("table_name"), *(
            F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()
        ))
        for name, df in db.tables().items()
    ))
