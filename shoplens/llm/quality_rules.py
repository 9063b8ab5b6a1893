"""Rules that reject texts which are not prose, as one projection of built-in functions.

``RULES`` is a table of thresholds on a text's length and on its symbol,
stop-word and line ratios. It is compiled into a single column expression, so
a scan measures and judges every text in one pass without a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import WHITE, documents

# Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"

# Common short words of English, French, German and Spanish.
STOP_WORDS = ("the of and to in a is that for it was with as on be at by this from or an are not "
              "le la les des de du et un une en que qui dans pour par sur est pas au elle il "
              "der die das und den dem ein eine nicht mit von zu im ist auf es sich "
              "el los las y una por con no su para del se lo").split()

# Words of a window that count as repeated when the window occurs again.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Texts pass whose ``metric`` is from ``least`` to ``most``, or that have under ``from_words`` words."""

    metric: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


RULES = (
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", most=0.25),
    Rule("exclamations_per_word", most=0.3),
    Rule("stop_word_share", least=0.03, from_words=30),
    Rule("duplicate_line_share", most=0.5),
)
"""What a text must meet besides the base rule; see ``RATIOS`` for the metrics."""

RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
"""Each metric as a ratio of two counts."""


def _long(column: Column) -> Column:
    return column.cast("long")


def _repeated_words(hashes: str) -> Column:
    """Words inside windows that occur twice or more in the text, from the hashes of its windows.

    Sorting (hash, position) pairs puts equal windows side by side; the
    positions of those that have an equal neighbour are then merged.
    """
    return F.expr(f"""
        aggregate(
          array_sort(flatten(transform(
            array(array_sort(transform({hashes}, (h, i) -> struct(h, i)))),
            s -> transform(
              filter(transform(s, (e, k) -> struct(e.i AS i, (k > 0 AND s[greatest(k - 1, 0)].h = e.h) OR
                (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].h = e.h) AS again)), e -> e.again),
              e -> e.i)))),
          struct(CAST(0 AS BIGINT) AS n, CAST(-{WINDOW} AS BIGINT) AS last),
          (a, i) -> struct(a.n + least(CAST({WINDOW} AS BIGINT), i - a.last) AS n, CAST(i AS BIGINT) AS last),
          a -> a.n)""")


def _computed(rows: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` and new columns, computed once for each row.

    The one-element ``inline`` keeps the optimizer from copying the columns'
    expressions into each place that uses them, such as a later filter or the
    body of a lambda, where they would run again for every word.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def count_text(rows: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Select ``keep`` and the counts of a text column; NULL counts as empty."""
    filled = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: _long(F.regexp_count(filled, F.lit(pattern)))
    counted = ["n_symbols", "n_exclamations"]
    rows = _computed(rows, keep, {
        "qr_words": F.array_remove(F.split(filled, WHITE), ""),
        "qr_lines": F.filter(F.split(filled, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]"))),
        "n_symbols": count(SYMBOLS), "n_exclamations": count("!")})
    words, lines = F.col("qr_words"), F.col("qr_lines")
    rows = _computed(rows, keep + counted, {
        "qr_hashes": F.transform(words, lambda w: F.xxhash64(w)),
        "n_words": _long(F.size(words)), "word_chars": _long(F.length(F.array_join(words, ""))),
        "n_stop_words": _long(F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))),
        "n_lines": _long(F.size(lines)), "n_dup_lines": _long(F.size(lines) - F.size(F.array_distinct(lines)))})
    counted += ["n_words", "word_chars", "n_stop_words", "n_lines", "n_dup_lines"]
    window = ", ".join(f"qr_hashes[i + {k}]" for k in range(WINDOW))
    rows = _computed(rows, keep + counted, {"qr_windows": F.expr(
        f"CASE WHEN size(qr_hashes) >= {WINDOW} THEN transform(sequence(0, size(qr_hashes) - {WINDOW}), "
        f"i -> xxhash64({window})) ELSE CAST(array() AS array<bigint>) END")})
    windows = F.col("qr_windows")
    return _computed(rows, keep + counted, {
        "n_repeat_words": F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
        .otherwise(_repeated_words("qr_windows"))})


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean: whether the counts meet every rule; a ratio over nothing is 0."""
    passed = F.lit(True)
    for rule in rules:
        over, under = RATIOS[rule.metric]
        ratio = F.coalesce(F.try_divide(over, under), F.lit(0.0))
        passed = passed & (ratio.between(rule.least, rule.most) | (F.col("n_words") < rule.from_words))
    return passed


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words",
          "n_exclamations"]


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add a struct ``quality`` with the counts of each text, ``base_failed`` and ``kept``.

    ``base_failed`` is true for texts under 10 words and for those with more
    than 20 percent of their words in repeated windows; they are never kept.
    NULL, empty and blank texts have no words and fail. Columns keep their
    names whatever they are; an existing ``quality`` is replaced.
    """
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "quality")).alias("qr_row"))
    rows = count_text(rows, f"qr_row.{text}", ["qr_row"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.select("qr_row", *COUNTS).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
            .select("qr_row.*", F.struct(*COUNTS, "base_failed", "kept").alias("quality")))


def kept_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` the rules keep, with all their columns."""
    judged = judge(docs.select(F.struct("*").alias("row"), "text"), rules)
    return judged.filter("quality.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    q = judge(documents(spark, data_dir).select("doc_id", "text"))
    return q.select("doc_id", *(f"quality.{c}" for c in [*COUNTS[:5], "base_failed", "kept", *COUNTS[5:]]))
