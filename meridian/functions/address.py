"""Read an IPv4 address text into its /24 network anchor and host part.

Both readings are plain column expressions, so they run inside whole-stage
code generation and need no Python worker. The rules, applied in order:

* null or empty text gives -1;
* text that does not split into exactly four parts at every '.' (empty parts
  kept) gives -2;
* a part is read as a signed 16-bit integer after removing surrounding ASCII
  white space (optional sign, digits, leading zeros allowed); the anchor needs
  parts one to three, the host part needs part four, and an unreadable part
  gives -3;
* otherwise the anchor is ``a*65536 + b*256 + c`` and the host part is ``d``.

There is no 0-255 check, so a negative part can produce a value equal to an
error code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = -1
WRONG_PART_COUNT = -2
UNREADABLE_PART = -3

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_SPACE = r"[\t\n\x0B\f\r ]"
_TRIMMED = " \t\n\x0B\f\r"
_PARTS = "__address_parts"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_value(part: Column) -> Column:
    """The part's value if it reads as a signed 16-bit integer, else null.

    The shape test (sign and digits after trimming ASCII white space) runs
    first, so the cast only sees well-formed text; a failing cast is slow.
    Casting to smallint makes the -32768..32767 range check part of the cast.
    """
    text = F.trim(part, F.lit(_TRIMMED))
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("short"))


def address_parts(address: Column | str) -> Column:
    """The address split at every '.', empty parts kept; null reads as one empty part."""
    # a backslash-escaped single character takes Java's split fast path
    return F.split(F.coalesce(_col(address), F.lit("")), "\\.", -1)


def anchor_from_parts(address: Column | str, parts: Column) -> Column:
    address = _col(address)
    a, b, c = (short_value(F.get(parts, i)).cast("long") for i in range(3))
    return (
        F.when(F.size(parts) == 4, F.coalesce(a * 65536 + b * 256 + c, F.lit(UNREADABLE_PART)))
        .when(address.isNull() | (address == ""), F.lit(MISSING))
        .otherwise(F.lit(WRONG_PART_COUNT))
        .cast("long")
    )


def host_from_parts(address: Column | str, parts: Column) -> Column:
    address = _col(address)
    d = short_value(F.get(parts, 3))
    return (
        F.when(F.size(parts) == 4, F.coalesce(d, F.lit(UNREADABLE_PART).cast("short")))
        .when(address.isNull() | (address == ""), F.lit(MISSING))
        .otherwise(F.lit(WRONG_PART_COUNT))
        .cast("short")
    )


def ip_anchor(address: Column | str) -> Column:
    """The /24 network number of an address as a bigint, or an error code."""
    return anchor_from_parts(address, address_parts(address))


def ip4(address: Column | str) -> Column:
    """The fourth part of an address as a smallint, or an error code."""
    return host_from_parts(address, address_parts(address))


def with_address_fields(
    df: DataFrame, address: str = "client_ip_address", anchor: str | None = "ip_anchor", host: str | None = "ip4"
) -> DataFrame:
    """Adds the anchor and host part of ``address``, splitting each address once.

    The split is a column of its own, which Spark keeps as a separate
    projection because several expressions read it, so one row costs one
    split instead of one per part.
    """
    staged = df.withColumn(_PARTS, address_parts(address))
    if anchor:
        staged = staged.withColumn(anchor, anchor_from_parts(address, F.col(_PARTS)))
    if host:
        staged = staged.withColumn(host, host_from_parts(address, F.col(_PARTS)))
    return staged.drop(_PARTS)


def is_blank(address: Column | str) -> Column:
    """True when the text is empty or holds only ASCII white space."""
    return _col(address).rlike(rf"^{ASCII_SPACE}*\z")
