"""Lenient reading of numeric text, as an invariant-culture number parser would.

Accepted text: optional ASCII white space around an optional sign, integer
digits in which any ',' after the first digit is ignored, an optional '.' with
fraction digits (the integer part may be absent, as in '.5'), and an optional
exponent. 'NaN', 'Infinity' and '-Infinity' in exactly that case give those
values. Everything else, and any value beyond the double range, gives 0.0.

A regular expression guards the cast, so Spark's own looser double parsing
(which would accept '1d', hexadecimal floats or 'inf') never applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.address import ASCII_SPACE

NUMBER_TEXT = (
    rf"^{ASCII_SPACE}*"
    r"([+-]?(?:[0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    rf"{ASCII_SPACE}*\z"
)

# Symbols read as special values, matched exactly.
SPECIAL_VALUES = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


def readable_double(text: Column | str) -> Column:
    """The double a text denotes, or null when it cannot be read."""
    text = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(F.regexp_extract(text, NUMBER_TEXT, 1), ",", "")
    value = body.try_cast("double")
    finite = F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")), value)
    special = None
    for symbol, number in SPECIAL_VALUES.items():
        test = text == symbol
        special = F.when(test, F.lit(number)) if special is None else special.when(test, F.lit(number))
    return F.coalesce(special, finite).cast("double")


def lenient_double(text: Column | str) -> Column:
    """The double a text denotes, or 0.0 when it cannot be read."""
    return F.coalesce(readable_double(text), F.lit(0.0))
