"""Iterative graph jobs: connected components and PageRank.

Each iteration is a join and an aggregate over distributed vertex and edge
tables; the vertex table is checkpointed into the shared checkpoint folder
every few iterations to cut lineage, and convergence is tested with one
small aggregate per check. Nothing is collected but a single number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node text reachable from each node.

    Min-label propagation: every node takes the smallest label among itself
    and its neighbours, then jumps to its label's label. Labels only
    decrease and stay inside the component, so the fixed point is the
    component minimum; the jump step cuts the rounds to about the log of
    the component diameter.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    und = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
           .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
           .distinct().checkpoint())
    labels = und.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        from_neighbours = und.join(labels.withColumnRenamed("node", "a"), "a").select(
            F.col("b").alias("node"), "label")
        spread = (labels.unionByName(from_neighbours).groupBy("node").agg(F.min("label").alias("label")))
        jumped = (spread.alias("s").join(spread.alias("t"), F.col("s.label") == F.col("t.node"), "left")
                  .select(F.col("s.node").alias("node"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")))
        new = jumped.checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), "node")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def pagerank(weights: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 10) -> DataFrame:
    """(page, rank) for weighted edges (src, dst, w); ranks sum to 1.

    Dangling pages spread their rank evenly over all pages. That uniform
    share is carried by one extra node ``U``: every dangling page sends
    ``damping / N`` of its value to ``U``, and ``U``'s value is the share
    still to be added to every page. Its effect on the next step reaches
    each page through one edge per page (weight ``damping * in(p)``, where
    ``in(p)`` is the page's normalised in-weight) and one self-edge, so a
    step is a single join of the value table with a fixed edge table and
    reads the previous values once. Lazy chains of steps therefore grow
    linearly; values are checkpointed every ``check_every`` steps, where
    the total absolute change of one step is compared with ``tol``.
    """
    spark = weights.sparkSession
    checkpoint_root(spark)
    w = weights.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"), "w")
    pages = (w.select(F.col("src").alias("page")).unionByName(w.select(F.col("dst").alias("page")))
             .distinct().checkpoint())
    n = pages.count()
    if n == 0:
        return pages.withColumn("rank", F.lit(None).cast("double"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    norm = w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    dangling = pages.join(out.select(F.col("src").alias("page")), "page", "left_anti").checkpoint()
    n_dangling = dangling.count()
    edges = (norm.select("src", "dst", (damping * F.col("p")).alias("coef"))
             .unionByName(norm.groupBy("dst").agg(F.sum("p").alias("in_p"))
                          .select(F.lit(_U).alias("src"), "dst", (damping * F.col("in_p")).alias("coef")))
             .unionByName(dangling.select(F.col("page").alias("src"), F.lit(_U).alias("dst"),
                                          F.lit(damping / n).alias("coef")))
             .unionByName(pages.limit(1).select(F.lit(_U).alias("src"), F.lit(_U).alias("dst"),
                                                F.lit(damping * n_dangling / n).alias("coef")))
             .checkpoint())
    nodes = pages.unionByName(pages.limit(1).select(F.lit(_U).alias("page"))).checkpoint()
    base = F.when(F.col("page") == _U, F.lit(0.0)).otherwise(F.lit((1 - damping) / n))
    values = nodes.select("page", F.when(F.col("page") == _U, F.lit(0.0)).otherwise(F.lit(1.0 / n)).alias("x"))

    def step(x: DataFrame) -> DataFrame:
        sent = (x.withColumnRenamed("page", "src").join(edges, "src")
                .groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("x") * F.col("coef")).alias("m")))
        return nodes.join(sent, "page", "left").select("page", (base + F.coalesce("m", F.lit(0.0))).alias("x"))

    def uniform(x: DataFrame) -> float:
        return x.filter(F.col("page") == _U).first()["x"]

    while True:
        for _ in range(check_every - 1):
            values = step(values)
        before = values.checkpoint()
        after = step(before).checkpoint()
        u_before, u_after = uniform(before), uniform(after)
        change = F.abs((F.col("a.x") + u_after) - (F.col("b.x") + u_before))
        delta = (after.alias("a").join(before.alias("b"), "page").filter(F.col("page") != _U)
                 .select(F.sum(change)).first()[0])
        values = after
        if delta is None or delta < tol:
            break
    return values.filter(F.col("page") != _U).select("page", (F.col("x") + F.lit(u_after)).alias("rank"))


# Key of the node that carries the dangling share; page ids are INT, so it cannot clash.
_U = 1 << 40
