"""Item recommendations from which users acted on which items.

Two items are alike when the same users act on both. A user is offered the
unseen items most like their own, then popular ones of the same group (items
linked by shared users), then popular ones of other groups.

No step pairs users with all items. A user with very many items says little
about which of them belong together, so similarities are learned from each
user's ``TASTE`` most used items. The lists of popular items are read only as
far as a user can have seen them, so every user still gets a full list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.graphs import connected_components

TASTE, NEAREST = 100, 50


def similar_items(uses: DataFrame) -> DataFrame:
    """(itemid, other, alike): the ``NEAREST`` most similar items of each item, from (uid, itemid, n)."""
    taste = Window.partitionBy("uid").orderBy(F.desc("n"), "itemid")
    kept = uses.withColumn("place", F.row_number().over(taste)).filter(F.col("place") <= TASTE).select("uid", "itemid")
    # A user's items come as one short list, so the pairs need no join.
    lists = kept.groupBy("uid").agg(F.collect_list("itemid").alias("items"))
    pairs = (lists.select("items", F.explode("items").alias("itemid")).select("itemid", F.size("items").alias("size"),
                                                                              F.explode("items").alias("other"))
             .groupBy("itemid", "other").agg(F.sum(1 / F.col("size")).alias("together")))
    own = pairs.filter(F.col("itemid") == F.col("other")).select("itemid", F.col("together").alias("alone"))
    alike = (pairs.filter(F.col("itemid") != F.col("other")).join(own, "itemid")
             .join(own.select(F.col("itemid").alias("other"), F.col("alone").alias("other_alone")), "other")
             .select("itemid", "other", (F.col("together") / F.sqrt(F.col("alone") * F.col("other_alone"))).alias("alike")))
    nearest = Window.partitionBy("itemid").orderBy(F.desc("alike"), "other")
    return alike.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= NEAREST).drop("place")


def recommend(uses: DataFrame, best: int = 10) -> DataFrame:
    """(uid, rank, itemid): up to ``best`` items that each user never acted on, best first, from (uid, itemid, n)."""
    groups = connected_components(uses.select(F.concat(F.lit("u"), "uid").alias("src"),
                                              F.concat(F.lit("i"), "itemid").alias("dst")))
    items = (uses.groupBy("itemid").agg(F.count(F.lit(1)).alias("users"))
             .join(groups, F.concat(F.lit("i"), "itemid") == F.col("node")).select("itemid", "users", F.col("component").alias("group")))
    popular = [F.desc("users"), F.col("itemid")]
    in_group = items.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(*popular)))
    # The overall list is only read to a depth that some user needs; one row per item is small next to the events.
    overall = items.withColumn("place", F.row_number().over(Window.orderBy(*popular)))
    sizes = items.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    users = (uses.groupBy("uid").agg(F.count(F.lit(1)).alias("seen"))
             .join(groups, F.concat(F.lit("u"), "uid") == F.col("node")).withColumnRenamed("component", "group").join(sizes, "group"))

    def first_places(users: DataFrame, n) -> DataFrame:
        return users.select("uid", "group", F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("place"))

    liked = (uses.join(similar_items(uses), "itemid").groupBy("uid", F.col("other").alias("itemid"))
             .agg(F.sum(F.log1p("n") * F.col("alike")).alias("score")).withColumn("own", F.lit(1)))
    near = (first_places(users, F.col("seen") + best).join(in_group, ["group", "place"])
            .select("uid", "itemid", F.lit(0.0).alias("score"), F.lit(1).alias("own")))
    # Only those who have seen almost all of their group need other items: as many as the group can take up, and ten.
    short = users.filter(F.col("size") - F.col("seen") < best)
    far = (first_places(short, F.col("size") + best).drop("group").join(overall, "place")
           .select("uid", "itemid", F.lit(0.0).alias("score"), F.lit(0).alias("own")))
    offers = (liked.unionByName(near).unionByName(far).groupBy("uid", "itemid").agg(F.max("own").alias("own"), F.max("score").alias("score"))
              .join(uses, ["uid", "itemid"], "left_anti").join(items.select("itemid", "users"), "itemid"))
    order = Window.partitionBy("uid").orderBy(F.desc("own"), F.desc("score"), *popular)
    return offers.select("uid", F.row_number().over(order).alias("rank"), "itemid").filter(F.col("rank") <= best)
