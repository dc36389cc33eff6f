"""Lenient conversion of message text to numbers.

Integers accept an optional sign and digits only; decimals accept plain or
exponent notation and round half up to the target scale. Anything else,
including overflow and NaN, is NULL rather than an error, so one bad message
never stops a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

_INTEGER_TEXT = "^[+-]?[0-9]+$"
_DECIMAL_TEXT = "^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_number_sql(x: str, target: T.DataType) -> str:
    """SQL converting cleansed text ``x`` to ``target`` (int, bigint or decimal); NULL when it does not fit."""
    if isinstance(target, (T.IntegerType, T.LongType)):
        return f"(CASE WHEN {x} RLIKE '{_INTEGER_TEXT}' THEN try_cast({x} AS {target.simpleString()}) END)"
    if isinstance(target, T.DecimalType):
        return f"(CASE WHEN {x} RLIKE '{_DECIMAL_TEXT}' THEN try_cast({x} AS {target.simpleString()}) END)"
    raise ValueError(f"no lenient conversion to {target.simpleString()}")
