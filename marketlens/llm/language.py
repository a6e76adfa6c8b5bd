"""Language identification for texts that may mix languages.

Each language is a distribution of byte trigrams within words.  A text's words
are drawn from a mixture of languages, whose proportions are estimated by
expectation maximisation.  Languages are added to the mixture, likeliest
first, as long as the likelihood gains more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import Vocabulary

UNDETERMINED = "und"
_BINS = 1 << 16
_TEXTS = 256
_LETTER = regex.compile(r"\p{L}")


def _trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all trigrams of the words, each word between two spaces, and the number in each word (its length)."""
    joined = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    inside = joined[1:-1] != 32
    code = (joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:])[inside]
    return (code * np.uint32(2654435761)) >> np.uint32(16), np.fromiter(map(len, words), np.int64, len(words))


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of a whole task, so that each task sends on one row per language and trigram at most."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(_BINS))
            for i in range(0, len(texts), _TEXTS):
                found = Vocabulary(texts.iloc[i : i + _TEXTS])
                if found.words:
                    bins, lengths = _trigrams(found.words)
                    total += np.bincount(bins, np.repeat(np.bincount(found.codes), lengths), _BINS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bin": seen, "n": total[seen].astype(np.int64)})


class LanguageModel:
    """Log probabilities of trigrams: one row per bin, one column per language."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.5):
        self.languages = languages
        self.log_p = np.log((counts + smoothing) / (counts.sum(axis=0) + smoothing * len(counts))).astype(np.float32)

    def _mixture(self, p: np.ndarray, found: Vocabulary, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the ``allowed`` languages in each text, and the log likelihood of its words under them."""
        starts = np.flatnonzero(np.diff(found.row, prepend=-1))
        texts, n = found.row[starts], np.maximum(found.lengths, 1)[:, None]
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(rounds):
            part = p * share[found.row]
            part /= part.sum(axis=1, keepdims=True)
            share = share.copy()
            share[texts] = np.add.reduceat(part, starts, axis=0) / n[texts]
        likelihood = np.zeros(len(n))
        likelihood[texts] = np.add.reduceat(np.log((p * share[found.row]).sum(axis=1)), starts)
        return share, likelihood

    def proportions(self, texts: pd.Series, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
        """Share of each language in each text, zero for those outside its chosen set."""
        found = Vocabulary(texts)
        count = len(self.languages)
        if not len(found.codes):
            return np.full((len(found.lengths), count), 1 / count)
        bins, lengths = _trigrams(found.words)
        by_word = np.add.reduceat(self.log_p[bins], np.cumsum(lengths) - lengths, axis=0).astype(np.float64)
        by_word -= by_word.max(axis=1, keepdims=True)
        p = np.exp(np.maximum(by_word, -60))[found.codes]

        full, _ = self._mixture(p, found, np.ones((len(found.lengths), count)), rounds)
        rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        chosen, best = self._mixture(p, found, (rank < 1).astype(float), 1)
        growing = np.ones(len(best), bool)
        for size in range(2, count + 1):
            share, likelihood = self._mixture(p, found, (rank < size).astype(float), rounds)
            value = likelihood - penalty * (size - 1) * np.log(np.maximum(found.lengths, 2))
            growing &= value > best
            if not growing.any():
                break
            chosen[growing], best[growing] = share[growing], value[growing]
        return chosen


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs(lang, text)`` whose lang is not null.

    What reaches the driver is one count per language and trigram bin, however
    large the corpus.
    """
    known = docs.select("lang", "text").filter("lang is not null and text is not null")
    counted = known.mapInPandas(_count_trigrams, "lang string, bin int, n long")
    rows = counted.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((_BINS, len(languages)))
    counts[rows["bin"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    return LanguageModel(languages, counts)


def language(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)``: the language with the largest share of each text, and that share.

    The share is drawn towards an even one as if by one more word, so short
    texts score less.  Texts that are null or have no letter, and all texts if
    nothing was learned, are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            for i in range(0, len(texts) if model.languages else 0, _TEXTS):
                part = texts.iloc[i : i + _TEXTS]
                lettered = np.array([bool(t) and bool(_LETTER.search(t)) for t in part])
                share = model.proportions(part)
                best = share.argmax(axis=1)
                n = np.array([len((t or "").split()) for t in part])
                even = 1 / len(model.languages)
                value = (share[np.arange(len(part)), best] * n + even) / (n + 1)
                lang[i : i + _TEXTS] = np.where(lettered, names[best], UNDETERMINED)
                score[i : i + _TEXTS] = np.where(lettered, value, 0.0)
            yield pd.DataFrame({"lang": lang, "score": score})

    return identified(text)
