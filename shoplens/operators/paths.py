"""Page sequences that several users walk through, of any length.

Each place of a walk knows the next few pages, which gives the short paths
without a join. Longer ones grow by a page at a time: a path can only be common
if the path without its first page and the one without its last page are, so
each step looks only at places where both were found. A user's places are put
in order slice by slice, which spreads a busy user's walk over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.session import work_dir

PAUSE_MS = 30 * 60 * 1000
# Pages that each place knows after its own.
PAGES_AHEAD = 3
# A slice lasts longer than the pauses before those pages.
SLICE_PAUSES = 8


def _in_slices(rows: DataFrame, ahead: int, pause_ms: int) -> DataFrame:
    """Each row in the ``slice`` of its time, and also in the one before where it may be among the next ``ahead`` places of a row."""
    start = lambda ts: ts - F.pmod(ts, F.lit(SLICE_PAUSES * pause_ms))
    slices = F.array(start(F.col("ts")), start(F.col("ts") - ahead * pause_ms))
    return rows.withColumn("slice", F.explode(F.array_distinct(slices)))


def _in_own_slice(pause_ms: int) -> Column:
    return F.col("ts") < F.col("slice") + SLICE_PAUSES * pause_ms


def _in_order() -> WindowSpec:
    return Window.partitionBy("uid", "slice").orderBy("ts", "page")


def page_steps(visits: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """(uid, ts, page, next_ts, walk) for each visit that another one follows within ``pause_ms``.

    ``walk`` has the visit's page and up to ``PAGES_AHEAD`` next ones of the
    user's walk, joined by '>'. Visits equal in user, time and page count once;
    those of one time go by page.
    """
    order, ahead = _in_order(), range(1, PAGES_AHEAD + 1)
    again = (F.lag("ts").over(order) == F.col("ts")) & (F.lag("page").over(order) == F.col("page"))
    once = (_in_slices(visits.select("uid", "ts", "page"), PAGES_AHEAD, pause_ms)
            .withColumn("again", again).filter(~F.coalesce("again", F.lit(False))))
    following = once.withColumns({f"{c}_{i}": F.lead(c, i).over(order) for i in ahead for c in ("ts", "page")})
    near, pages = F.lit(True), [F.col("page")]
    for i in ahead:
        near = near & (F.col(f"ts_{i}") - F.col(f"ts_{i - 1}" if i > 1 else "ts") <= pause_ms)
        pages.append(F.when(near, F.col(f"page_{i}")))
    return following.filter(_in_own_slice(pause_ms) & (F.col("ts_1") - F.col("ts") <= pause_ms)).select(
        "uid", "ts", "page", F.col("ts_1").alias("next_ts"), F.concat_ws(">", *pages).alias("walk"))


def _one_page_longer(places: DataFrame, pause_ms: int) -> DataFrame:
    """``places`` whose next place is also there, with the last page of its ``walk`` added to theirs."""
    following = _in_slices(places, 1, pause_ms).withColumn("after", F.lead(F.struct("ts", "walk")).over(_in_order()))
    page = lambda walk, i: F.split_part(walk, F.lit(">"), F.lit(i))
    is_next = (F.col("after.ts") == F.col("next_ts")) & (page("after.walk", 1) == page("walk", 2))
    return following.filter(_in_own_slice(pause_ms) & is_next).select(
        "uid", "ts", "page", "next_ts", F.concat_ws(">", "walk", F.substring_index("after.walk", ">", -1)).alias("walk"))


def common_paths(visits: DataFrame, min_users: int = 3, pause_ms: int = PAUSE_MS) -> DataFrame:
    """(path, pages, users) for every path of two or more pages that ``min_users`` distinct users walked.

    ``visits`` has ``uid``, ``ts`` in milliseconds and ``page``, none of them
    NULL. A walk ends where the next visit is more than ``pause_ms`` later.
    """
    spark, found = visits.sparkSession, work_dir(visits.sparkSession, "common-paths")
    read = lambda: spark.read.schema("path string, users long, pages int").parquet(found)
    places = page_steps(visits, pause_ms)
    pages = 2
    while True:
        # A walk that ends with the last round's path has no longer one.
        places = places.filter(F.substring_index("walk", ">", pages - 1) != F.col("walk")).checkpoint()
        (places.select(F.substring_index("walk", ">", pages).alias("path"), "uid").distinct()
         .groupBy("path").agg(F.count(F.lit(1)).alias("users"))
         .filter(F.col("users") >= min_users).withColumn("pages", F.lit(pages))
         .write.mode("append").partitionBy("pages").parquet(found))
        common = read().filter(F.col("pages") == pages)
        if common.isEmpty():
            return read().select("path", "pages", "users")
        if pages > PAGES_AHEAD:
            # There may be as many common paths as places, so they are never sent whole to the driver and every task.
            places = _one_page_longer(places.join(common.select(F.col("path").alias("walk")).hint("merge"), "walk", "left_semi"), pause_ms)
        pages += 1
