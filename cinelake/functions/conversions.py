"""Safe type casting: invalid values become null, whether ANSI mode is on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each pattern captures the castable part of a string. Spark's casts alone would accept '1d' and
# '0x1p3' as numbers and reject '162.0' as an integer.
_DECIMAL = r"\A\s*([+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|[+-]?inf(?:inity)?))\s*\z"
_INTEGER = r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z"
_WHOLE_NUMBER = r"\A\s*([+-]?\d+)(?:\.0*)?\s*\z"
_DATE = r"\A\s*(?!0000)(\d{4}-\d\d?-\d\d?(?=[ T]|\s*\z)|\d{4}(?:-\d\d?)?(?=\s*\z))"
_PATTERNS_BY_TYPE = {
    "double": _DECIMAL,
    "float": _DECIMAL,
    "bigint": _WHOLE_NUMBER,
    "int": _INTEGER,
    "date": _DATE,
}


def convert(value: Column, from_type: str, to_type: str) -> Column:
    """Cast a source value to its declared type, returning null if the cast fails.

    Strings may have surrounding whitespace. Casting a string to int truncates its fraction, while
    bigint (used for film ids) rejects a nonzero fraction; both return null on overflow. A date may
    omit its day or month, and a time after a full date is ignored.
    """
    if from_type == to_type:
        return value
    if from_type == "string":
        value = F.regexp_extract(value, _PATTERNS_BY_TYPE[to_type], 1)
    return value.try_cast(to_type)
