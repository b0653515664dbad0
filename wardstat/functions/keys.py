"""Hashed keys: lowercase hex MD5 over UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c: Column | str) -> Column:
    """MD5 of one natural key."""
    return F.md5(_col(c))


def composite_key(cols: list[Column | str], sep: str = "|") -> Column:
    """MD5 of the fields joined by `sep`; NULL when any field is NULL (concat, not concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.md5(F.concat(*parts))


def surrogate_key(cols: list[Column | str], sep: str = "|", null_text: str = "NULL") -> Column:
    """NULL-safe MD5 key: each field cast to text with NULL written as `null_text`.

    A NULL and the text 'NULL' hash alike, and separators inside values are not escaped.
    """
    return F.md5(F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in cols]))


def stamp_text(ts: Column | str) -> Column:
    """A timestamp_ntz as 'yyyy-MM-dd HH:mm:ss.SSS', truncated to milliseconds.

    Built from the zone-free string form of the value, so no session time zone or
    daylight-saving gap can shift it (date_format would go through the session zone).
    """
    s = _col(ts).cast("string")
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 3), 3, "0"))


def version_key(id_col: Column | str, ts: Column | str, sep: str = "|") -> Column:
    """MD5 of the id, a separator and the stamp text; NULL if either is NULL."""
    return composite_key([id_col, stamp_text(ts)], sep)
