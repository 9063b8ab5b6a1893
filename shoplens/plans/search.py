"""Search queries over film documents' actor names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import search as s
from shoplens.sources.tables import read_table


def _one_query(spark: SparkSession, data_dir: str, query_id: int) -> DataFrame:
    return read_table(spark, data_dir, "search_queries").filter(F.col("query_id") == query_id)


def search_nested_match(spark: SparkSession, data_dir: str, query_id: int = 1) -> DataFrame:
    """Ids of documents sharing at least one token with the stored query ``query_id``."""
    docs = read_table(spark, data_dir, "movie_docs")
    return s.matching_docs(docs, _one_query(spark, data_dir, query_id)).select("id")


def search_top_hits(spark: SparkSession, data_dir: str, query_id: int = 1, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the stored query ``query_id`` by BM25."""
    docs = read_table(spark, data_dir, "movie_docs")
    return s.bm25_top(docs, _one_query(spark, data_dir, query_id), k).select("rank", "id", "score")


def batch_search_top_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every stored query at once."""
    docs = read_table(spark, data_dir, "movie_docs")
    return s.bm25_top(docs, read_table(spark, data_dir, "search_queries"), k)


# ---- reference SQL ------------------------------------------------------------

# Tokens: Han characters are spaced apart first, then runs of letters/digits are taken.
SEARCH_TERMS_SQL = r"""doc_terms AS (
  SELECT id, unnest(regexp_extract_all(regexp_replace(lower(a.name), '(\p{Han})', ' \1 ', 'g'),
                                       '[\p{L}\p{N}]+')) AS token
  FROM (SELECT id, unnest(actor_list) AS a FROM movie_docs) WHERE a.name IS NOT NULL),
query_terms AS (
  SELECT query_id, unnest(regexp_extract_all(regexp_replace(lower(query_text), '(\p{Han})', ' \1 ', 'g'),
                                             '[\p{L}\p{N}]+')) AS token
  FROM search_queries)"""

SEARCH_NESTED_MATCH_SQL = f"""WITH {SEARCH_TERMS_SQL}
SELECT DISTINCT d.id FROM doc_terms d JOIN (SELECT DISTINCT token FROM query_terms WHERE query_id = 1) q
ON d.token = q.token"""

BM25_SQL = f"""{SEARCH_TERMS_SQL},
tf AS (SELECT id, token, count(*) AS tf FROM doc_terms GROUP BY id, token),
dl AS (SELECT id, count(*) AS dl FROM doc_terms GROUP BY id),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM dl),
qt AS (SELECT query_id, token, count(*) AS qtf FROM query_terms GROUP BY query_id, token),
scores AS (
  SELECT qt.query_id, tf.id,
         round(sum(qt.qtf * ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
                   / (tf.tf + 1.2 * (0.25 + 0.75 * dl.dl / stats.avgdl))), 6) AS score
  FROM qt JOIN df USING (token) JOIN tf USING (token) JOIN dl USING (id), stats
  GROUP BY qt.query_id, tf.id),
ranked AS (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS INTEGER) AS rank,
                  id, score FROM scores WHERE score > 0)"""

SEARCH_TOP_HITS_SQL = f"""WITH {BM25_SQL}
SELECT rank, id, score FROM ranked WHERE query_id = 1 AND rank <= 10"""

BATCH_SEARCH_TOP_HITS_SQL = f"""WITH {BM25_SQL}
SELECT query_id, rank, id, score FROM ranked WHERE rank <= 10"""
