"""The suffix tree against a plain Python version that counts all contexts in dictionaries, on texts made up for the tests."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import language_model
from shoplens.llm.language_model import DEPTH, DISCOUNT, GAIN, LEAST


def plain_scores(texts, held_out):
    """log10 probabilities of texts, by single words and by the tree."""
    lines = [(*(t or "").lower().split(), None) for t in texts]
    training = [x for x, out in zip(lines, held_out) if not out]
    words = collections.Counter(w for x in training for w in x)
    whole = sum(words.values()) + 0.5 * (len(words) + 1)
    following = collections.defaultdict(collections.Counter)
    for line in training:
        padded = (None, *line)
        for at in range(1, len(padded)):
            for size in range(1, min(DEPTH, at) + 1):
                following[padded[at - size:at]][padded[at]] += 1
    states = {}

    def chance(context, word):
        """The probability of a word after the longest state that ends the context."""
        if not context:
            return (words[word] + 0.5) / whole
        shorter = chance(context[1:], word)
        if context not in states:
            return shorter
        n = following[context][word]
        return (n - DISCOUNT if n >= LEAST else 0) / following[context].total() + states[context] * shorter

    for context in sorted(following, key=len):
        total, often = following[context].total(), {w: n for w, n in following[context].items() if n >= LEAST}
        left = max(1 - sum(n - DISCOUNT for n in often.values()) / total, 1e-9)
        gain = (total - sum(often.values())) * math.log(left)
        for word, n in often.items():
            shorter = chance(context[1:], word)
            gain += n * math.log(((n - DISCOUNT) / total + left * shorter) / shorter)
        if gain >= GAIN:
            states[context] = left
    assert {len(c) for c in states} == {1, 2, 3}
    for line in lines:
        padded = (None, *line)
        yield (sum(math.log10(chance((), w)) for w in line),
               sum(math.log10(chance(padded[max(0, at - DEPTH):at], padded[at])) for at in range(1, len(padded))))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    phrases = ["the red fox runs home", "a red fox sleeps", "the old dog runs away", "the old dog sleeps at home", "one red dog"]
    made = [" ".join(rng.choice(phrases + [f"rare{rng.randrange(90)}"]) for _ in range(rng.randrange(1, 12))) for _ in range(150)]
    return [*made, made[0], made[0], "the the the the the the " * 20, "", None, "fox", "Unheard words"]


@pytest.mark.parametrize("often", [language_model.OFTEN, 60, 5])
def test_scores_equal_a_plain_tree_however_the_work_is_split(make_documents, monkeypatch, texts, often):
    monkeypatch.setattr(language_model, "GROUPED", 300)
    got = {r.doc_id: r for r in language_model.score(make_documents(texts), F.col("doc_id") % 5 == 1, often).collect()}
    for i, (base, full) in enumerate(plain_scores(texts, [i % 5 == 1 for i in range(len(texts))])):
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(full), texts[i]


def test_no_next_word_of_a_frequent_context_is_left_out(make_documents, monkeypatch, texts):
    # The table holds all words of these texts, but there are many more pairs of words.
    monkeypatch.setattr(language_model, "CARRIED", 130)
    rng = random.Random(4)
    texts = texts + [" ".join(rng.choices("the a one red old fox dog runs sleeps away at home".split(), k=30)) for _ in range(100)]
    got = {r.doc_id: r for r in language_model.score(make_documents(texts), F.col("doc_id") % 5 == 1, 5).collect()}
    for i, (base, full) in enumerate(plain_scores(texts, [i % 5 == 1 for i in range(len(texts))])):
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(full), texts[i]


def test_next_words_too_rare_to_count_get_no_rows(make_documents, monkeypatch, texts):
    count, made = language_model._count_next, []
    monkeypatch.setattr(language_model, "_count_next", lambda *args: made.append(count(*args)) or made[-1])
    language_model.score(make_documents(texts), F.col("doc_id") % 5 == 1, 5)
    assert len(made) > 1
    for rows in made:
        assert rows.filter((F.col("n") < LEAST) & (F.col("places") <= 5)).isEmpty() and not rows.isEmpty()


def test_words_outside_the_table_keep_their_own_base_score(make_documents, monkeypatch, texts):
    monkeypatch.setattr(language_model, "CARRIED", 20)
    got = {r.doc_id: r for r in language_model.score(make_documents(texts), F.col("doc_id") % 5 == 1).collect()}
    for i, (base, full) in enumerate(plain_scores(texts, [i % 5 == 1 for i in range(len(texts))])):
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(full, rel=0.2, abs=1)
