"""Column expressions: address and number reading, dates, keyed hashing and noise."""

from meridian.functions.address import ip4, ip_anchor, is_blank, with_address_fields
from meridian.functions.dates import month_label, month_window, previous_day, run_range, trailing_days
from meridian.functions.hashing import discrete_laplace, encode_key, fresh_secret, hash_uniform
from meridian.functions.numbers import lenient_double

__all__ = [
    "discrete_laplace",
    "encode_key",
    "fresh_secret",
    "hash_uniform",
    "ip4",
    "ip_anchor",
    "is_blank",
    "lenient_double",
    "month_label",
    "month_window",
    "previous_day",
    "run_range",
    "trailing_days",
    "with_address_fields",
]
