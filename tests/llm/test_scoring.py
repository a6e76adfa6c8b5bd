from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import scoring
from marketlens.llm.scoring import PRIORS, score_texts

WORDS = np.random.default_rng(3).zipf(1.5, 6000) % 90
TEXTS = [" ".join(f"w{w}" for w in WORDS[i * 50 : i * 50 + 50 + i]) for i in range(90)]
ODD = [None, "", " \t\n ", "w1", "W1  w1\nnever", "never met", "naïve 日本 \U0001f600", "w1 " * 3000, TEXTS[0], TEXTS[0]]
SCHEMA = "doc_id long, text string, part string, n long"


def _plain(rows, learned):
    """Scores by dictionaries of all n-grams of the learned texts."""
    tokens = lambda text: (text or "").encode().lower().split() + ["end"]
    grams = Counter()
    for text in learned:
        seen = ["start", "start", *tokens(text)]
        for i in range(2, len(seen)):
            grams.update([(seen[i],), tuple(seen[i - 1 : i + 1]), tuple(seen[i - 2 : i + 1])])
            grams.update([("before", seen[i - 1]), ("before", *seen[i - 2 : i])])
    singles = {g: n for g, n in grams.items() if len(g) == 1}
    total, types = sum(singles.values()), len(singles)

    def score(text):
        state, base, full = ("start", "start"), 0.0, 0.0
        for word in tokens(text):
            p = (grams[(word,)] + 0.5) / (total + 0.5 * (types + 1))
            base += log10(p)
            for prior, context in zip(PRIORS, (state[1:], state)):
                p = (grams[(*context, word)] + prior * p) / (grams[("before", *context)] + prior)
            full += log10(p)
            state = (state[1], word)
        return len(tokens(text)), sum((w,) in singles for w in tokens(text)), total, base, full

    return sorted((i, *score(text)) for i, text in rows)


@pytest.mark.parametrize("part_steps, share", [(2_000_000, 1e-6), (300, 1e-6), (300, 0.01)])
def test_scores_equal_a_plain_backoff_model(spark, monkeypatch, part_steps, share):
    monkeypatch.setattr(scoring, "PART_STEPS", part_steps)  # small parts spread frequent words over grids
    monkeypatch.setattr(scoring, "WORD_SHARE", share)
    rows = [*enumerate(ODD + TEXTS), (3, "w1"), (3, "w2 w1"), (None, "w3")]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], SCHEMA)
    found = [tuple(r) for r in score_texts(docs, F.col("doc_id") % 3 != 1).collect()]
    expected = _plain([(-1 if i is None else i, t) for i, t in rows], [t for i, t in rows if i is not None and i % 3 != 1])
    for got, want in zip(sorted((-1 if r[0] is None else r[0], *r[1:]) for r in found), expected, strict=True):
        assert got == pytest.approx(want, abs=1e-6)


def test_learned_phrases_score_above_their_single_words(spark):
    learned = [(i, "the red fox runs home", None, None) for i in range(50)]
    docs = spark.createDataFrame([*learned, (50, "the red fox", None, None), (51, "home fox the", None, None)], SCHEMA)
    gains = {r.doc_id: r.score - r.base_score for r in score_texts(docs, F.col("doc_id") < 50).collect()}
    assert gains[0] > gains[50] > 0 > gains[51]


def test_scores_without_texts_or_without_learned_ones(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    row = score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
