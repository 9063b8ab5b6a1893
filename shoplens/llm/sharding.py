"""Shards of near-equal bytes that are compact in the documents' metadata: a k-d tree.

Each node is split at the weighted median of the dimension in which it is
widest, until there is a leaf for every shard. A node that becomes an odd number
of shards is split at the smaller half's share instead. Medians are found by counting:
each round sums the bytes of every node over 4,096 equal steps of its key range
and goes on within the step that holds the middle. The driver sees one row for
each node only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.ordering import running_totals
from shoplens.llm.words import documents, stored

# Bits of a key: the coordinate first, then a hash that parts equal coordinates.
_COORDINATE, _HASH, _STEP = 30, 30, 12


def number_key(value: Column, low: float, high: float) -> Column:
    """A coordinate key for numbers from ``low`` to ``high``."""
    scaled = (value.cast("double") - low) / max(high - low, 1e-9)
    return F.floor(F.least(F.greatest(F.coalesce(scaled, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * ((1 << _COORDINATE) - 1))


def label_key(value: Column) -> Column:
    """A coordinate key for labels: equal labels get the same place."""
    return F.shiftrightunsigned(F.xxhash64(value), 64 - _COORDINATE)


def _medians(rows: DataFrame, cuts: dict[int, tuple[int, int]]) -> dict[int, int]:
    """For each node and dimension, the first key right of the weighted median: {node: key}."""
    spark = rows.sparkSession
    low = {node: 0 for node in cuts}
    before = {node: 0 for node in cuts}
    bits = _COORDINATE + _HASH
    while bits:
        bits -= _STEP
        state = spark.createDataFrame([(n, d, half, low[n], before[n]) for n, (d, half) in cuts.items()],
                                      "node long, dimension int, half long, low long, before long")
        step = F.shiftright(F.element_at("keys", F.col("dimension")) - F.col("low"), bits)
        in_order = Window.partitionBy("node").orderBy("step")
        sums = (rows.join(F.broadcast(state), "node").withColumn("step", step)
                .filter((F.col("step") >= 0) & (F.col("step") < 1 << _STEP))
                .groupBy("node", "half", "before", "step").agg(F.sum("size").alias("size"))
                .withColumn("upto", F.col("before") + F.sum("size").over(in_order)))
        found = (sums.filter(F.col("upto") >= F.col("half")).groupBy("node")
                 .agg(F.min(F.struct("step", "upto", "size")).alias("at")).collect())
        for node, (at, upto, size) in found:
            low[node] += at << bits
            before[node] = upto - size
            if not bits and upto - cuts[node][1] < cuts[node][1] - before[node]:
                low[node] += 1  # the row at the middle is nearer to the left half
    return low


def kd_leaves(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows with ``keys`` (array of dimension keys) and ``size``; ``shards`` leaves of near-equal size."""
    dims = range(len(rows.first()["keys"])) if rows.take(1) else range(0)
    rows = rows.withColumn("node", F.lit(1).cast("long"))
    coordinate = lambda d: F.shiftright(F.col("keys")[d], _HASH)
    becomes = {1: shards}
    while True:
        spread = [(F.max(coordinate(d)) - F.min(coordinate(d))).alias(f"d{d}") for d in dims]
        nodes = rows.groupBy("node").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), *spread).collect()
        # A split that moved no row leaves equal keys, which can't be parted.
        stuck = {r["node"] for r in nodes if r["node"] > 1 and r["node"] ^ 1 not in {x["node"] for x in nodes}}
        wide = [r for r in nodes if becomes[r["node"]] > 1 and r["n"] > 1 and r["node"] not in stuck]
        if not wide:
            break
        cuts = {r["node"]: (1 + max(dims, key=lambda d: r[f"d{d}"]),
                            r["size"] * (becomes[r["node"]] // 2) // becomes[r["node"]]) for r in wide}
        at = _medians(rows, cuts)
        for node in cuts:
            becomes[2 * node], becomes[2 * node + 1] = becomes[node] // 2, becomes[node] - becomes[node] // 2
        table = rows.sparkSession.createDataFrame([(n, d, at[n]) for n, (d, _) in cuts.items()],
                                                  "node long, dimension int, first_right long")
        right = F.element_at("keys", F.col("dimension")) >= F.col("first_right")
        split = (rows.join(F.broadcast(table), "node", "left")
                 .withColumn("node", F.when(F.col("dimension").isNull(), F.col("node"))
                             .otherwise(2 * F.col("node") + right.cast("long")))
                 .drop("dimension", "first_right"))
        rows = stored(split, "kd-nodes")
    leaves = sorted((r["node"] for r in nodes), key=lambda n: bin(n)[3:])
    table = rows.sparkSession.createDataFrame(list(zip(leaves, range(len(leaves)))), "node long, shard int")
    return rows.join(F.broadcast(table), "node").drop("node")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 (1 for NULL). Dimensions are
    ``size``, ``doc_id``, ``source`` and ``lang``; a NULL counts as the
    lowest number or as a label of its own. ``slot`` numbers the rows of a
    shard from 0 without gaps. Fewer rows than shards leave shards empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    meta = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"),
                              F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                              "source", "lang"), "document-sizes")
    low = meta.agg(F.min("doc_id"), F.max("doc_id"), F.max(F.log2("size")), F.sum("size")).first()
    if low[3] is None:
        return meta.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 64 - _HASH)
    keys = [number_key(F.log2("size"), 0, low[2]), number_key(F.col("doc_id"), low[0] or 0, low[1] or 0),
            label_key(F.col("source")), label_key(F.col("lang"))]
    rows = meta.select("doc_id", "size", "text_crc32",
                       F.array(*(F.shiftleft(k.cast("long"), _HASH) + own for k in keys)).alias("keys"))
    leaves = kd_leaves(stored(rows, "kd-keys"), shards)
    return running_totals(leaves.drop("keys"), F.col("shard"), F.xxhash64("doc_id", "text_crc32"),
                          F.lit(1).cast("long"), "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight with near-equal bytes, and its slot there."""
    return shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
