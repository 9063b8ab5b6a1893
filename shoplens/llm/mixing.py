"""Mix sources to target weights by temperature.

A source's share of the mix is its share of all tokens raised to a power:
1 keeps the sources as they are, 0 makes them equal, and more than 1 favours
large ones. The power is found by bisection: the lowest one whose mix repeats no document more
often than a limit, or the one whose mix has a given entropy. The mix is then
realised as whole passes over each source, and a part of one more. The largest
source gets one whole pass, so every document stays in the mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.ordering import running_totals
from shoplens.llm.words import WHITE, documents

# A document is repeated up to so many times.
REPEATS = 2.0


def word_count(text: str = "text") -> Column:
    """Words of a text, and one for its end."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE), "")) + 1


def _bisect(reached: Callable[[float], bool]) -> float:
    """The lowest power from 0 on at which a condition holds that holds from some power on."""
    low, high = 0.0, 1.0
    if reached(low):
        return low
    while not reached(high):
        low, high = high, 2 * high
        if high > 64:
            raise ValueError("no mix of these sources is as uneven as that")
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def passes(tokens: dict, repeats: float | None = REPEATS, entropy: float | None = None) -> dict:
    """Passes over each source, one for the least repeated: {source: passes}.

    ``entropy`` (in bits) asks for the power whose mix is at most that even;
    otherwise ``repeats`` limits how often a source is read.
    """
    if not tokens:
        return {}
    total = sum(tokens.values())
    shares = {s: n / total for s, n in tokens.items()}

    def rates(power: float) -> dict:
        raw = {s: p ** (power - 1) for s, p in shares.items()}
        return {s: r / min(raw.values()) for s, r in raw.items()}

    def bits(power: float) -> float:
        raised = [p ** power for p in shares.values()]
        return -sum(x / sum(raised) * math.log2(x / sum(raised)) for x in raised)

    if entropy is not None:
        return rates(_bisect(lambda power: bits(power) <= entropy))
    return rates(_bisect(lambda power: max(rates(power).values()) <= repeats))


def mix(docs: DataFrame, repeats: float | None = REPEATS, entropy: float | None = None, blocks: int = 100,
        size: Column | None = None, source: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs``, repeated to the mix's weights, with ``mix_pass``, ``mix_block``, ``mix_order``.

    ``mix_pass`` counts the copies of a row from 0. The run is cut into
    ``blocks`` of equal budgets that each hold the sources in the weights of
    the mix; reading them in turn, each by ``mix_order``, gives the training
    order. Rows without a source form a source of their own. Equal rows are
    mixed as often as they occur. Columns of ``docs`` with the names of the
    three new ones are replaced.
    """
    size = word_count() if size is None else size
    docs = docs.drop("mix_pass", "mix_block", "mix_order")
    own = "mix_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    tokens = docs.groupBy(source).agg(F.sum(size).alias("n")).collect()
    rates = passes({r[0]: r[1] for r in tokens}, repeats, entropy)
    table = docs.sparkSession.createDataFrame(
        [(r[0], r[1], float(rates[r[0]])) for r in tokens],
        f"{own}source {docs.schema[source].dataType.simpleString()}, {own}tokens long, {own}rate double")
    place = F.xxhash64(F.lit(seed), *(F.col(c) for c in docs.columns))
    ordered = running_totals(docs, F.col(source), place, size, own + "at")
    share = F.col(own + "at") / F.col(own + "tokens")
    copies = F.greatest(F.ceil(F.round(F.col(own + "rate") - share, 9)), F.lit(1)).cast("int")
    when = (F.col("mix_pass") + share) / F.col(own + "rate")
    return (ordered.join(table, F.col(source).eqNullSafe(F.col(own + "source")))
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), copies - 1)))
            .withColumn("mix_block", F.least(F.floor(when * blocks), F.lit(blocks - 1)).cast("int"))
            .withColumn("mix_order", F.xxhash64(F.lit(seed), "mix_pass", *(F.col(c) for c in docs.columns)))
            .select(*docs.columns, "mix_pass", "mix_block", "mix_order"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's copies in the mix of all sources, with their place in the training order."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count().alias("n_tokens"))
    return mix(docs, size=F.col("n_tokens"))
