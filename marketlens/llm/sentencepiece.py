"""SentencePiece encoding and decoding with an existing model file.

An Aho-Corasick automaton over the pieces reads each stretch of text once.  At
every position its output links list the pieces that end there, and each is
tried as the last piece of the best segmentation so far.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
#: Most stretches of text that an encoder remembers, those before them aside, and most pairs of pieces; long stretches are not worth it.
_CACHED = 100_000
_PAIRS = 400_000
_LONGEST = 64
_TEXTS = 512


class Pieces:
    """The pieces of a model file and the segmentation of text into them.

    A unigram model asks for the largest sum of piece scores.  A BPE model asks
    for the pieces that its merges arrive at; those are the only ones of which
    every two neighbours, taken alone, are left apart by the merges, so a piece
    is tried only after a neighbour with which that holds.  White space becomes
    part of the pieces, and characters without a piece become bytes.
    """

    def __init__(self, model_file: str):
        self.model_file = model_file

    def __getstate__(self) -> dict:
        return {"model_file": self.model_file}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        spec = sentencepiece_model_pb2.ModelProto()
        with open(self.model_file, "rb") as f:
            spec.ParseFromString(f.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        automaton, self._ids, self._bytes = ahocorasick.Automaton(), {}, {}
        self._scores = [p.score for p in spec.pieces]
        for i, piece in enumerate(spec.pieces):
            if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self._ids[piece.piece] = i
                automaton.add_word(piece.piece, (len(piece.piece), i, piece.score))
            elif piece.type == kinds.BYTE:
                self._bytes[int(piece.piece[1:-1], 16)] = i
        automaton.make_automaton()
        self._texts = [p.piece for p in spec.pieces]
        self._alphabet = {c for c in self._ids if len(c) == 1}
        # Pieces hold white space at their start only, and characters without a piece stand alone.
        lone = re.escape("".join(c for c in map(chr, range(128)) if c not in self._alphabet))
        self._stretch = re.compile(f"{SPACE}*[^{SPACE}{lone}]+|{SPACE}+|[{lone}]" if lone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._merges = spec.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self._unknown = spec.trainer_spec.unk_id
        self._prefix = spec.normalizer_spec.add_dummy_prefix
        self._apart: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        return automaton

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two neighbouring pieces, best pair first, gives these pieces again."""
        pieces, ids, scores = (self._texts[left], self._texts[right]), self._ids, self._scores
        parts = list(pieces[0] + pieces[1])
        joined = [ids.get(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best, at = None, -1
            for k, i in enumerate(joined):
                if i is not None and (best is None or scores[i] > best):
                    best, at = scores[i], k
            if at < 0:
                return len(parts) == 2 and parts[0] == pieces[0]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = ids.get(parts[at - 1] + parts[at])
            if at < len(joined):
                joined[at] = ids.get(parts[at] + parts[at + 1])

    def _segment(self, stretch: str) -> list[int]:
        """One pass over text in which every character has a piece: best score, last piece and where that starts, by position."""
        size = len(stretch) + 1
        best, piece_at, start_at = [None] * size, [-1] * size, [0] * size
        best[0] = 0.0
        merges, apart = self._merges, self._apart
        for last, (length, piece, score) in self._automaton.iter(stretch):
            end, start = last + 1, last + 1 - length
            before, now = best[start], best[end]
            if before is None:
                continue
            if merges:
                # Only one piece can end here, and the automaton names longer ones first.
                if now is not None:
                    continue
                if start:
                    pair = piece_at[start], piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(*pair)
                    if not fits:
                        continue
            elif now is not None and before + score <= now:
                continue
            best[end], piece_at[end], start_at[end] = before + score, piece, start
        ids, end = [], len(stretch)
        while end:
            ids.append(piece_at[end])
            end = start_at[end]
        return ids[::-1]

    def _solve(self, stretch: str) -> list[int]:
        if self._alphabet.issuperset(stretch):
            return self._segment(stretch)
        ids: list[int] = []
        for known, run in groupby(stretch, self._alphabet.__contains__):
            if known:
                ids += self._segment("".join(run))
            elif self._bytes:
                ids += [self._bytes[b] for b in "".join(run).encode()]
            else:
                ids.append(self._unknown)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text; null and empty texts have none."""
        automaton = self._automaton
        if not text or not automaton:
            return np.zeros(0, np.int32)
        if len(self._known) > _CACHED:  # what is met again is taken over, so frequent stretches are never forgotten
            self._before, self._known = self._known, {}
        if len(self._apart) > _PAIRS:
            self._apart.clear()
        known, before = self._known, self._before
        stretches = self._stretch.findall((SPACE if self._prefix else "") + text.replace(" ", SPACE))
        solved = {s: before.get(s) or array("i", self._solve(s)).tobytes() for s in set(stretches).difference(known)}
        ids = b"".join([solved.get(s) or known[s] for s in stretches])
        known.update((s, i) for s, i in solved.items() if len(s) <= _LONGEST)
        return np.frombuffer(ids, np.int32)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_file=self.model_file)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        return self._processor.decode(np.asarray(ids).tolist())


@cache
def _worker_pieces(model_file: str) -> Pieces:
    """The encoder of a Python worker: what one task has segmented, the next ones need not."""
    return Pieces(model_file)


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, model_file: str, decoded: str | None = None) -> DataFrame:
    """``docs(text, ...)`` with a column ``ids``, the piece ids of each whole text.

    Null and empty texts have an empty list.  ``decoded`` names a column for
    the text that the ids decode to.  Columns of these names are replaced.
    """
    docs = docs.drop("ids", *([decoded] if decoded else []))
    fields = [*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))]
    fields += [StructField(decoded, StringType())] if decoded else []

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _worker_pieces(model_file)
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(i, _TEXTS)
                found = [pieces.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns = [*part.columns, pa.ListArray.from_arrays(ends, np.concatenate(found))]
                if decoded:
                    columns.append(pa.array(map(pieces.decode, found), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.mapInArrow(encoded, StructType(fields))
