"""Memory of the steps that run in Python workers; the texts are made up for the test."""

import tracemalloc

import numpy as np
import pandas as pd

from marketlens.llm import scoring, sentencepiece


def test_weighing_a_part_takes_a_bounded_memory_a_step():
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{w}" for w in rng.zipf(1.3, 1000) % 5000) for _ in range(300)]
    docs = pd.DataFrame({"text": texts, "learns": True, "doc": np.arange(len(texts))})
    hashes, codes, lengths = scoring._tokens(docs["text"])
    words = scoring._Counts.of(np.append(hashes, scoring._START), np.append(np.bincount(codes), len(texts)))
    none = scoring._Counts(words.keys[:0], words.values[:0])
    corpus = scoring._Corpus(len(codes), len(hashes), words, none, 1)
    rows = pd.concat(scoring._walk(iter([docs]), corpus))
    facts = pd.DataFrame({"key": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
    tracemalloc.start()
    try:
        found = scoring._weigh(rows, facts, corpus)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found["n_tokens"].sum() == lengths.sum()
    assert peak < 100 * lengths.sum()


def test_encoder_forgets_rare_stretches_and_keeps_frequent_ones(monkeypatch):
    monkeypatch.setattr(sentencepiece, "_CACHED", 50)
    pieces = sentencepiece.Pieces(sentencepiece.model_path())
    solved = []
    solve = pieces._solve
    monkeypatch.setattr(pieces, "_solve", lambda s: solved.append(s) or solve(s))
    for i in range(500):
        assert pieces.decode(pieces.encode(f"often x{i}")) == f"often x{i}"
    assert sum("often" in s for s in solved) == 1
    assert len(pieces._known) <= 60
