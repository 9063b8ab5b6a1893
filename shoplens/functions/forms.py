"""Form-body helpers for collector requests (``a=1&log=<url-encoded JSON>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def form_field(body: Column, name: str) -> Column:
    """Raw value of the first ``&``-separated field whose name is exactly ``name``.

    A field's name is its text before the first '='; a field without '='
    has an empty value. NULL when no field has that name.
    """
    field = F.get(F.filter(F.split(body, "&"), lambda f: F.substring_index(f, "=", 1) == name), 0)
    eq = F.instr(field, "=")
    return F.when(field.isNull(), F.lit(None).cast("string")).when(eq > 0, F.substring(field, eq + 1, 1 << 30)) \
        .otherwise(F.lit(""))


def url_decode(raw: Column) -> Column:
    """Percent-decoding with '+' as space; NULL on broken escapes or invalid UTF-8.

    The decoder maps invalid UTF-8 to U+FFFD, so a U+FFFD that was not in the
    input (literally or as its own escape) marks a body that does not decode.
    """
    decoded = F.try_url_decode(raw)
    had_marker = F.upper(raw).contains("%EF%BF%BD") | raw.contains(REPLACEMENT_CHAR)
    return F.when(~decoded.contains(REPLACEMENT_CHAR) | had_marker, decoded)
