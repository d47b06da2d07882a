"""Column expressions: code normalisation, mark parsing and validation, display text."""

from gradebook.functions.codes import code, given, is_blank, strip
from gradebook.functions.marks import (
    bad_mark_fields,
    clamp,
    clamp_marks,
    decimal_number,
    mark_is_valid,
    parse_marks,
    percentage,
    total_flag,
    total_of,
    whole_number,
)

__all__ = [
    "bad_mark_fields",
    "clamp",
    "clamp_marks",
    "code",
    "decimal_number",
    "given",
    "is_blank",
    "mark_is_valid",
    "parse_marks",
    "percentage",
    "strip",
    "total_flag",
    "total_of",
    "whole_number",
]
