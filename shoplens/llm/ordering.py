"""Running totals within large groups, without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows of a group that one task orders, on average.
RUN = 50_000


def running_totals(rows: DataFrame, group: Column, place: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before a row.

    Rows are ordered by ``place``, a hash (any bigint, evenly spread). Each
    group is cut into runs of consecutive hashes, so a group of any size is
    spread over tasks: a row's total is that of the runs before its own plus
    that within its run. Rows with equal places come in any order.
    """
    taken = set(rows.columns)
    fresh = lambda stem: next(c for c in (f"{stem}{i}" for i in range(len(taken) + 1)) if c not in taken)
    key, at, run, size, before = (fresh(x) for x in ("group_", "place_", "run_", "value_", "before_"))
    unsigned = F.shiftrightunsigned(place, 1)
    total = rows.count()
    runs = max(1, -(-total // RUN))
    placed = (rows.withColumn(key, group).withColumn(at, unsigned).withColumn(size, value)
              .withColumn(run, F.shiftright(F.col(at), 31) * F.lit(runs) / F.lit(1 << 32)))
    placed = placed.withColumn(run, F.floor(run))
    in_order = Window.partitionBy(key).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    sums = (placed.groupBy(key, run).agg(F.sum(size).alias(before))
            .withColumn(before, F.coalesce(F.sum(before).over(in_order), F.lit(0)))
            .select(F.col(key).alias(key + "k"), F.col(run).alias(run + "k"), before))
    within = Window.partitionBy(key, run).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn(name, F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(sums, F.col(key).eqNullSafe(F.col(key + "k")) & (F.col(run) == F.col(run + "k")))
            .withColumn(name, F.col(name) + F.col(before))
            .select(*rows.columns, name))
