"""Column-to-column building blocks: safe casts, hash keys and rule-based labels."""

from wardstat.functions.casts import date_key, hour_start, safe_date, safe_decimal, safe_int
from wardstat.functions.keys import composite_key, hash_key, stamp_text, surrogate_key, version_key
from wardstat.functions.text import null_sentinels, normalize_spaces

__all__ = [
    "composite_key",
    "date_key",
    "hash_key",
    "hour_start",
    "normalize_spaces",
    "null_sentinels",
    "safe_date",
    "safe_decimal",
    "safe_int",
    "stamp_text",
    "surrogate_key",
    "version_key",
]
