"""Search over the actor names of film documents: token match and BM25 ranking.

The index is three aggregates built with ordinary shuffles: term frequency
per (document, token), document length, and document frequency per token.
A query joins its tokens to the document frequencies, then to the postings
of those tokens only; scores are summed per (query, document) and the top
ten per query are kept with a ranked window, which Spark trims per task
before the shuffle. Corpus-wide N and average length enter as scalar
subqueries, so no row is paired with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.json import evaluate_once
from shoplens.functions.text import tokens

K1 = 1.2
B = 0.75


def doc_terms(docs: DataFrame) -> DataFrame:
    """(id, token) for every token of every non-null actor name, repeats kept."""
    names = docs.select("id", F.explode("actor_list").alias("a")).filter(F.col("a.name").isNotNull())
    return names.select("id", F.explode(tokens(F.col("a.name"))).alias("token"))


def query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, token, qtf): tokens of each query text with their repeat count."""
    return (queries.select("query_id", F.explode(tokens(F.col("query_text"))).alias("token"))
            .groupBy("query_id", "token").agg(F.count(F.lit(1)).alias("qtf")))


def matching_docs(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, id) where some actor-name token equals some query token."""
    q = queries.select("query_id", F.explode(tokens(F.col("query_text"))).alias("token")).distinct()
    d = doc_terms(docs).distinct()
    return d.join(q, "token").select("query_id", "id").distinct()


def bm25_top(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best documents per query by BM25."""
    terms = doc_terms(docs)
    tf = terms.groupBy("id", "token").agg(F.count(F.lit(1)).alias("tf"))
    dl = terms.groupBy("id").agg(F.count(F.lit(1)).alias("dl"))
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    # Corpus size and mean length: one scalar subquery, bound once on the
    # (small) query side so every score reads the same values.
    stats = dl.select(F.struct(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl"))).scalar()
    qt = evaluate_once(query_terms(queries).join(df, "token"), corpus=stats)
    n_docs, avgdl = F.col("corpus.n"), F.col("corpus.avgdl")

    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = K1 * (1 - B + B * F.col("dl") / avgdl)
    part = F.col("qtf") * idf * F.col("tf") * (K1 + 1) / (F.col("tf") + norm)
    scores = (qt.join(tf, "token").join(dl, "id")
              .groupBy("query_id", "id").agg(F.sum(part).alias("raw"))
              .filter(F.col("raw") > 0).select("query_id", "id", F.round("raw", 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("id")))
    return (scores.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "id", "score"))
