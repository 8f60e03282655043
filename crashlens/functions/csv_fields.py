r"""Column expressions for validating and parsing raw CSV lines.

Fields are comma-delimited and may be double-quoted. Inside quotes, commas are literal and ``\"``
is an escaped quote. Empty fields, quoted or not, parse as null. Whitespace is not trimmed.

``from_csv`` is unsafe for untrusted input: a line with more than ``maxColumns`` commas fails the
whole job even in permissive mode, and a line starting with a byte order mark (BOM) loses its
leading digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_BITS = {"int": 32, "bigint": 64}

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
INFERRED_TYPES = ["int", "bigint", "double", "string"]

# The repeated group is possessive, so that a field with many escapes can't overflow the stack.
_QUOTED_CONTENT = r'[^"\\]*(?:\\"?+[^"\\]*)*+'
_ANY_FIELD = f'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*)'
_FIELD_TEXT_AND_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|[^,]*)"?,'
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches_schema(line: Column, sql_types: Iterable[str]) -> Column:
    """Check that the line has one field per type and each integer field is empty or fits its type.

    Uses a single regex match, so the line can be validated without splitting it.
    """
    return _full_match(line, ",".join(map(_field_pattern, sql_types)))


def has_field_count(line: Column, count: int) -> Column:
    """Check for exactly ``count`` fields. An empty line has one, and a trailing comma adds one."""
    return matches_schema(line, ["string"] * count)


def starts_with_empty_field(line: Column) -> Column:
    return line.startswith(",") | line.startswith('"",')


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of fields, stripping the enclosing quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_TEXT_AND_COMMA)
    )


def parse_field(field: Column, sql_type: str) -> Column:
    """Parse a field returned by :func:`split_fields` as ``sql_type``."""
    if sql_type == "string":
        return F.nullif(F.replace(field, F.lit('\\"'), F.lit('"')), F.lit(""))
    return F.nullif(field, F.lit("")).try_cast(sql_type)


def is_integer(text: Column, sql_type: str) -> Column:
    """Match an optionally signed integer that fits ``sql_type``, with no surrounding whitespace."""
    return _full_match(text, _integer_pattern(sql_type))


def is_decimal(text: Column) -> Column:
    """Match a decimal number with an optional decimal point and exponent."""
    return _full_match(text, _DECIMAL)


def infer_type_index(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest matching type; null for null input."""
    return (
        F.when(~is_decimal(text), INFERRED_TYPES.index("string"))
        .when(is_integer(text, "int"), INFERRED_TYPES.index("int"))
        .when(is_integer(text, "bigint"), INFERRED_TYPES.index("bigint"))
        .when(F.isnotnull(text), INFERRED_TYPES.index("double"))
    )


def widest_type(width: Column) -> Column:
    """Aggregate :func:`infer_type_index` values to the widest type, defaulting to ``string``."""
    return F.coalesce(F.get(F.lit(INFERRED_TYPES), F.max(width)), F.lit("string"))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _field_pattern(sql_type: str) -> str:
    if sql_type == "string":
        return _ANY_FIELD
    int_pattern = _integer_pattern(sql_type)
    return f'(?:"{int_pattern}?"|{int_pattern}?)'


def _integer_pattern(sql_type: str) -> str:
    limit = 2 ** (INTEGER_BITS[sql_type] - 1)
    # The atomic group prevents backtracking into every number on a mismatch later in the line.
    return rf"(?>(?:\+?{_digit_range_pattern(limit - 1)}|-{_digit_range_pattern(limit)})(?![0-9]))"


def _digit_range_pattern(limit: int) -> str:
    """Build a regex that matches the integers from 0 to ``limit``, inclusive.

    The alternatives cover numbers with fewer digits, smaller numbers of the same length, and
    ``limit`` itself.
    """
    digits = str(limit)
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    fewer_digits_pattern = f"[0-9]{{1,{len(digits) - 1}}}+"
    return f"0*(?:{'|'.join([fewer_digits_pattern, *same_length_patterns, digits])})"
