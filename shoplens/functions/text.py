"""Text tokens for search: one token per Han character, runs of other letters/digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Han character, or a maximal run of letters and digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order, repeats kept; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))
