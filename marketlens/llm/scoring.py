"""Scoring texts with a trigram language model learned from a corpus.

The model is a weighted backoff automaton.  Its state is the last two words read.
An arc reads a word that the corpus has after them; where it has none, a failure
arc leads to the state of the last word alone, and from there to single words.
A state's arcs are smoothed towards the shorter state by a Dirichlet prior, so its
failure weight is the prior's share, and all that can follow a state sums to one.

The automaton grows with the corpus, so no machine holds it.  One pass from left
to right carries the state through each text and sends every step to the part of
the automaton that knows its last word.  All arcs that the step may take or fail
to lie there, in a part of bounded size: they are counted from the steps of the
learned texts, and then weigh those of all texts.  A word with too many steps for
one part is spread over a grid, by the words before and after it; its pairs
are counted across the cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import Vocabulary
from marketlens.sources.storage import new_folder

#: Words with at least this share of all tokens have their counts in memory; others get them by a join.
WORD_SHARE = 1e-7
#: Steps in one part of the automaton.
PART_STEPS = 2_000_000
#: Weight of the shorter state, in tokens, in the states of one and of two words.
PRIORS = (20.0, 5.0)
_SLICE_BYTES = 8 << 20
_START, _END = (np.uint64(xxhash.xxh64_intdigest(w)).view(np.int64) for w in (b"\r", b"\n"))  # no word holds a line end
_STEPS = "part long, n_frequent int, n_rare int, n_docs int, steps binary, asked array<long>, learned array<long>"
_SCORES = "doc long, copies long, n_tokens long, n_known long, base double, score double"


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in runs of about ``_SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        place = batch["text"].str.len().fillna(0).cumsum() // _SLICE_BYTES
        for _, rows in batch.groupby(place.to_numpy(), sort=False):
            yield rows


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, the number of each token among them, and tokens per text; each text ends in an end token."""
    found = Vocabulary(texts)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in found.words], np.uint64).view(np.int64)
    return np.append(hashes, _END), np.insert(found.codes, np.cumsum(found.lengths), len(hashes)), found.lengths + 1


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _slices(batches):
        hashes, codes, _ = _tokens(rows["text"])
        yield pd.DataFrame({"word": hashes, "n": np.bincount(codes, minlength=len(hashes))})


class _Counts(NamedTuple):
    """Numbers by sorted key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> _Counts:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys, -1 for those that are missing."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def get(self, keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        at = self.find(keys)
        return np.where(at >= 0, np.append(self.values, 0)[at], default)


class _Corpus(NamedTuple):
    """What every task knows of the learned texts: totals, and counts of frequent words."""

    tokens: int
    types: int
    words: _Counts
    #: Into how many rows and columns the steps of a very frequent word are dealt.
    grids: _Counts
    parts: int


def _pair(first: np.ndarray, second: np.ndarray, side: int) -> np.ndarray:
    """Keys of word pairs; ``side`` tells which of the two is the very frequent word."""
    a, b = first.view(np.uint64), second.view(np.uint64)
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(side)).view(np.int64)


def _parts(hashes: np.ndarray, before: np.ndarray, last: np.ndarray, word: np.ndarray, grid: np.ndarray, parts: int) -> np.ndarray:
    """The part of each step: by its last word, and for very frequent ones by the cell of their grid."""
    scattered = lambda x: ((x * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20)) % np.uint64(parts)
    part = scattered(hashes.view(np.uint64))[last].astype(np.int64)
    hot = np.flatnonzero(grid[last] > 1)
    deal, side = hashes.view(np.uint64) >> np.uint64(7), grid[last[hot]].astype(np.uint64)
    cell = (deal[before[hot]] % side) * side + deal[word[hot]] % side
    part[hot] = scattered(hashes.view(np.uint64)[last[hot]] + cell * np.uint64(0x9E3779B97F4A7C15))
    return part


def _packed(*columns: np.ndarray) -> bytes:
    """32-bit numbers, compressed by byte position."""
    return b"".join(np.ascontiguousarray(c.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for c in columns)


def _walk(batches: Iterator[pd.DataFrame], corpus: _Corpus) -> Iterator[pd.DataFrame]:
    """Carry the state through each text and send its steps to the parts of the automaton.

    A row holds the steps of a slice of texts in one part.  ``asked`` are keys of counts that
    the part cannot take from its own steps, ``learned`` what these steps add to them.
    """
    compress = zstandard.ZstdCompressor(level=3).compress
    for rows in _slices(batches):
        hashes, word, lengths = _tokens(rows["text"])
        hashes = np.append(hashes, _START)
        place = corpus.words.find(hashes)  # frequent words come first, by their place in memory
        by_place = np.lexsort((place, place < 0))
        hashes, place, number = hashes[by_place], place[by_place], np.argsort(by_place).astype(np.int32)
        word, start = number[word], number[-1]
        doc = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
        starts = np.cumsum(lengths) - lengths
        last = np.roll(word, 1)
        last[starts] = start
        before = np.roll(last, 1)
        before[starts] = start

        grid = corpus.grids.get(hashes, 1)
        part = _parts(hashes, before, last, word, grid, corpus.parts)
        order = np.lexsort((word, last, part))
        doc, word, last, before, part = (x[order] for x in (doc, word, last, before, part))
        n_places = np.count_nonzero(place >= 0)
        doc_key, learns = rows["doc"].to_numpy(np.int64), rows["learns"].to_numpy(bool)

        found = []
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, codes = np.unique(np.concatenate([before[a:b], last[a:b], word[a:b]]), return_inverse=True)
            docs, doc_code = np.unique(doc[a:b], return_inverse=True)
            size = b - a
            frequent = np.searchsorted(own, n_places)
            data = [_packed(np.diff(place[own[:frequent]], prepend=0)), hashes[own[frequent:]].tobytes()]
            data += [doc_key[docs].tobytes(), learns[docs].tobytes()]
            steps = compress(b"".join([*data, _packed(codes[:size], codes[size : 2 * size], codes[2 * size :], doc_code)]))
            asked = np.unique(word[a:b])
            asked = hashes[asked[asked >= n_places]]
            added = np.zeros(len(asked), np.int64)
            hot = np.flatnonzero(grid[last[a:b]] > 1) + a
            if len(hot):
                u, v, w = (hashes[x[hot]] for x in (before, last, word))
                keys, at = np.unique(np.concatenate([_pair(u, v, 1), _pair(v, w, 0)]), return_inverse=True)
                added = np.append(added, np.bincount(at, np.tile(learns[doc[hot]], 2)).astype(np.int64))
                asked = np.append(asked, keys)
            found.append((part[a], frequent, len(own) - frequent, len(docs), steps, asked, added))
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _STEPS.split(", ")])


def _numbers(data: np.ndarray, columns: int) -> np.ndarray:
    """What ``_packed`` made of so many columns."""
    return np.ascontiguousarray(data.reshape(columns, 4, -1).transpose(0, 2, 1)).view("<i4")[:, :, 0]


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each key that a part asks for; Arrow leaves the steps, which come along, where they are."""
    for batch in batches:
        keys = batch.column("asked")
        part = batch.column("part").take(pc.list_parent_indices(keys))
        yield pa.RecordBatch.from_arrays([part, keys.flatten(), batch.column("learned").flatten()], ["part", "key", "n"])


def _unpacked(rows: pd.DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words and texts of a part, which of the texts are learned, and per step the numbers of its three words and its text."""
    decompress = zstandard.ZstdDecompressor().decompress
    words, docs, learns = [], [], []
    n_words = n_docs = n_steps = 0
    sizes = [zstandard.frame_content_size(s) for s in rows["steps"]]
    about = 4 * rows["n_frequent"] + 8 * rows["n_rare"] + 9 * rows["n_docs"]
    steps = np.empty((4, int(sum(sizes) - about.sum()) // 16), np.int32)  # filled in place, as it is most of a part
    for row in rows.itertuples():
        data = np.frombuffer(decompress(row.steps), np.uint8)
        sizes = [4 * row.n_frequent, 8 * row.n_rare, 8 * row.n_docs, row.n_docs]
        places, rare, doc, learn, rest = np.split(data, np.cumsum(sizes))
        words += [frequent[np.cumsum(_numbers(places, 1)[0])], np.frombuffer(rare.tobytes(), np.int64)]
        docs.append(np.frombuffer(doc.tobytes(), np.int64))
        learns.append(learn.astype(bool))
        own = steps[:, n_steps : n_steps + len(rest) // 16]
        own[:] = _numbers(rest, 4)
        own += np.array([[n_words], [n_words], [n_words], [n_docs]], np.int32)
        n_words, n_docs, n_steps = n_words + row.n_frequent + row.n_rare, n_docs + row.n_docs, n_steps + own.shape[1]
    distinct, number = np.unique(np.concatenate(words), return_inverse=True)
    number = number.astype(np.int32)
    for column in steps[:3]:
        column[:] = number[column]
    return distinct, np.concatenate(docs), np.concatenate(learns), *steps


def _weigh(rows: pd.DataFrame, facts: pd.DataFrame, corpus: _Corpus) -> pd.DataFrame:
    """Count the arcs of one part, and sum for each text the log weights of its steps there."""
    if rows.empty:
        return pd.DataFrame({c.split()[0]: [] for c in _SCORES.split(", ")})
    words, docs, learns, before, last, word, doc = _unpacked(rows, corpus.words.keys)
    known = _Counts.of(facts["key"].to_numpy(np.int64), facts["n"].to_numpy(np.int64))
    count = corpus.words.get(words, known.get(words, 0))
    learned = learns[doc]
    spread = corpus.grids.get(words, 1) > 1

    def seen(number: np.ndarray, size: int) -> np.ndarray:
        """How often learned texts have each number."""
        return np.bincount(number[learned], minlength=size)

    def arcs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each step's pair, the pairs, and how often learned texts have them."""
        pair = first.astype(np.int64)
        pair *= len(words)
        pair += second
        number, pairs = pd.factorize(pair)
        number = number.astype(np.int32)
        return number, pairs, seen(number, len(pairs))

    context, pairs, n_context = arcs(before, last)
    first, second = pairs // len(words), pairs % len(words)
    n_context = np.where(spread[second], known.get(_pair(words[first], words[second], 1), 0), n_context)
    short, pairs, n_short = arcs(last, word)
    first, second = pairs // len(words), pairs % len(words)
    n_short = np.where(spread[first], known.get(_pair(words[first], words[second], 0), 0), n_short)
    n_last = np.where(spread, count, seen(last, len(words)))

    single = (count + 0.5) / (corpus.tokens + 0.5 * (corpus.types + 1))
    after_one = (n_short + PRIORS[0] * single[second]) / (n_last[first] + PRIORS[0])
    long, pairs, n_long = arcs(context, word)
    _, example = np.unique(long, return_index=True)
    after_two = (n_long + PRIORS[1] * after_one[short[example]]) / (n_context[context[example]] + PRIORS[1])

    total = partial(np.bincount, doc, minlength=len(docs))
    sums = {"copies": total(words[word] == _END), "n_tokens": total(), "n_known": total(count[word] > 0)}
    sums |= {"base": total(np.log10(single)[word]), "score": total(np.log10(after_two)[long])}
    return pd.DataFrame({"doc": docs} | sums).astype({"copies": "int64", "n_known": "int64"})


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs(doc_id, text)``.

    The model learns from the rows where ``learns`` holds.  ``base_score`` is the log10 probability
    of the text by single words, ``score`` that by the automaton; ``n_known`` counts the tokens that
    learned texts have.  Null and empty texts are one end token.  Repeated rows stay, with equal scores.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"), F.xxhash64("doc_id", "text").alias("doc"))
    folder = new_folder(spark, "ngrams")
    counted = texts.filter("learns").select("text").mapInPandas(_count_words, "word long, n long")
    counted.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    # at most 1 / WORD_SHARE words, or one for each half of a part if these are more
    least = min(WORD_SHARE * tokens, PART_STEPS / 2)
    frequent = counts.filter(F.col("n") >= least).toPandas()
    frequent = _Counts.of(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))
    begun = frequent.get(np.array([_END]), 0)  # each text has one start and one end
    frequent = _Counts.of(np.append(frequent.keys, _START), np.append(frequent.values, begun))
    grid = np.ceil(np.sqrt(2 * frequent.values / PART_STEPS)).astype(np.int64)
    grids = _Counts(frequent.keys[grid > 1], grid[grid > 1])
    corpus = _Corpus(tokens, types, frequent, grids, 1 + 2 * tokens // PART_STEPS)

    # both uses take all columns, so that they share one shuffle
    steps = texts.select("text", "learns", "doc").mapInPandas(partial(_walk, corpus=corpus), _STEPS).repartition("part")
    asked = steps.mapInArrow(_asked, "part long, key long, n long").groupBy("part", "key").agg(F.sum("n").alias("n"))
    known = counts.filter(F.col("n") < least).select(F.lit(None).cast("long").alias("part"), F.col("word").alias("key"), "n")
    total = F.sum("n").over(Window.partitionBy("key"))  # a key has a row for each part at most
    facts = asked.unionAll(known).select(F.col("part").alias("place"), "key", total.alias("n")).filter("place is not null")

    weighed = steps.groupBy("part").cogroup(facts.groupBy("place")).applyInPandas(lambda rows, known: _weigh(rows, known, corpus), _SCORES)
    sums = weighed.groupBy("doc").agg(*[F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base", "score")])
    each = lambda c: F.col(c) / F.col("copies")
    return texts.select("doc_id", "doc").join(sums, "doc").select(
        "doc_id",
        each("n_tokens").cast("long").alias("n_tokens"),
        each("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        each("base").alias("base_score"),
        each("score").alias("score"),
    )
