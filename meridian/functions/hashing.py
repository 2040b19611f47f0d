"""Keyed pseudo-random numbers computed from row content.

Random choices in this library (noise for private counts, contribution
bounds, the training split) are derived from a SHA-256 hash of a secret and the
row's content instead of ``rand()``. A retried or recomputed task therefore
draws the same numbers, and the result does not depend on how the data are
partitioned. The secret appears as a literal in query plans and event logs, so
those are as sensitive as the secret itself.
"""

from __future__ import annotations

import secrets as _secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 52 bits of the hash give a double with every bit significant.
_HEX_DIGITS = 13
_SCALE = float(2**52)
NULL_MARK = "~"


def fresh_secret() -> str:
    """A new random secret, one per release."""
    return _secrets.token_hex(32)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_key(columns: Sequence[Column | str]) -> Column:
    """An unambiguous text for a tuple of values: each value length-prefixed, null marked."""
    if not columns:
        return F.lit("")
    parts = []
    for c in columns:
        text = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit(NULL_MARK)))
    return F.concat_ws("|", *parts)


def hash_uniform(secret: str, stream: str, key: Column) -> Column:
    """A number strictly inside (0, 1), uniform over keys, fixed by secret, stream and key."""
    digest = F.sha2(F.concat(F.lit(f"{secret}|{stream}|"), key), 256)
    top = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
    return (top.cast("double") + F.lit(0.5)) / F.lit(_SCALE)


def hash_order_key(secret: str, stream: str, key: Column) -> Column:
    """A 52-bit integer usable as a random but repeatable sort key."""
    digest = F.sha2(F.concat(F.lit(f"{secret}|{stream}|"), key), 256)
    return F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")


def geometric(u: Column, scale: float) -> Column:
    """floor(-ln(u) * scale): P(G >= n) = exp(-n / scale) for n = 0, 1, 2, ..."""
    return F.floor(-F.log(u) * F.lit(float(scale))).cast("long")


def discrete_laplace(secret: str, key: Column, scale: float) -> Column:
    """Integer noise Z with P(Z = z) proportional to exp(-|z| / scale).

    The difference of two independent geometric draws (Ghosh, Roughgarden and
    Sundararajan, 2009). ``key`` identifies the cell, so each cell gets its own
    independent draw and the same cell always gets the same one.
    """
    return geometric(hash_uniform(secret, "noise-a", key), scale) - geometric(
        hash_uniform(secret, "noise-b", key), scale
    )
