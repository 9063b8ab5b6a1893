"""Name rewriting for change-log columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_to_lower_camel(name: Column) -> Column:
    """``out_trade_no`` -> ``outTradeNo``: split on '_', the first piece in lower case,
    each later piece with its first character upper case and the rest lower case.

    A leading '_' leaves an empty first piece, so ``_id`` becomes ``Id``; empty
    inner pieces vanish, so ``a__b`` becomes ``aB``.
    """
    pieces = F.split(name, "_")
    words = F.transform(
        pieces,
        lambda w, i: F.when(i == 0, F.lower(w)).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
    )
    return F.array_join(words, "")
