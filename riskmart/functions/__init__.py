"""Column-level helpers: surrogate keys, UTC dates, trailing windows, exact means."""

from riskmart.functions.columns import date_lit, exact_mean, trailing_window, trimmed, utc_date
from riskmart.functions.keys import fast_surrogate_key, key_collisions, surrogate_key

__all__ = [
    "date_lit",
    "exact_mean",
    "fast_surrogate_key",
    "key_collisions",
    "surrogate_key",
    "trailing_window",
    "trimmed",
    "utc_date",
]
