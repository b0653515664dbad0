"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinels(c: Column | str, tokens: list[str]) -> Column:
    """NULL when the text equals one of `tokens` exactly; other text is kept byte for byte."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def normalize_spaces(c: Column | str) -> Column:
    """Trim, collapse each run of white space to one space and lower-case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))
