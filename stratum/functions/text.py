"""Text helpers: Unicode-aware tokenising and digit normalising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Lower-cased terms of a text in order (array<string>)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def digits_only(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")
