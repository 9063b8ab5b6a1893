"""Chat transcripts for training, with logged snapshots of the same conversation collapsed.

A chat service that logs a conversation after every turn stores it many times,
each time a little longer. A conversation is dropped when its turns are the
first turns of a longer one; of equal conversations the one with the smallest
id stays. Rolling hashes of the turns find these without comparing texts: the
hash of a whole conversation equals the prefix hash of every one that goes on
from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, n, role, text, a, b): turns by position, exact repeats of a turn left out.

    ``a`` and ``b`` are two independent hashes of the turns up to this one.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "h1", "h2")
    # Hashes pass over NULLs, so which of the two is NULL is hashed too.
    said = ["role", "text", F.isnull("role"), F.isnull("text")]
    hashed = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text", F.xxhash64(*said).alias("h1"),
        F.xxhash64(F.lit("b"), *said[::-1]).alias("h2"))
    same = [F.lag(c).over(in_order).eqNullSafe(F.col(c)) for c in ("turn", "h1", "h2")]
    fresh = hashed.withColumn("again", (F.row_number().over(in_order) > 1) & same[0] & same[1] & same[2])
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return (fresh.filter(~F.col("again")).withColumn("n", F.row_number().over(in_order))
            .withColumn("a", F.bit_xor(F.xxhash64("n", "h1")).over(so_far))
            .withColumn("b", F.bit_xor(F.xxhash64("n", "h2")).over(so_far))
            .select("conv_id", "n", "role", "text", "a", "b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal): conversations that no other one continues or repeats."""
    prefixes = _numbered_turns(turns).select("conv_id", "n", "a", "b")
    last = F.max(F.struct("n", "a", "b"))
    whole = prefixes.groupBy("conv_id").agg(last.alias("last")).select("conv_id", "last.*")
    different = whole.groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_equal"))
    to_go = F.lead("n").over(Window.partitionBy("conv_id").orderBy("n"))
    continued = prefixes.withColumn("next", to_go).filter("next IS NOT NULL").select("n", "a", "b").distinct()
    return (different.join(continued, ["n", "a", "b"], "left_anti")
            .select("conv_id", F.col("n").alias("n_turns"), "n_equal"))


def render(turns: DataFrame, start: str = "<|{role}|>\n", end: str = "<|end|>\n") -> DataFrame:
    """(conv_id, n_turns, n_equal, text): maximal conversations as one training text each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. A NULL role is written as ``unknown`` and a NULL
    text as an empty one. Turns without a ``conv_id`` belong to no
    conversation. Exact repeats of a turn count once; different turns with
    one number all stay, in a fixed order.
    """
    before, after = start.split("{role}")
    turn = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(after),
                    F.coalesce("text", F.lit("")), F.lit(end))
    rendered = (_numbered_turns(turns).join(maximal_conversations(turns), "conv_id")
                .groupBy("conv_id", "n_turns", "n_equal")
                .agg(F.array_sort(F.collect_list(F.struct("n", turn.alias("said")))).alias("turns")))
    return rendered.select("conv_id", "n_turns", "n_equal", F.array_join("turns.said", "").alias("text"))


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations, snapshots collapsed, as training texts."""
    return render(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))
